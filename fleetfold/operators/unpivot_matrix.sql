SELECT c.sheet_id, c.host_pos, c.host, c.field_pos,
  (SELECT regexp_replace(min(f.field), '^\s+|\s+$', '', 'g') FROM sheet_fields f
    WHERE f.sheet_id = c.sheet_id AND f.field_pos = c.field_pos) AS field,
  c.value, c.field_pos <= 5 AS identity
FROM sheet_cells c
