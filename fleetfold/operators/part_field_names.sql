SELECT DISTINCT ON (sheet_id, field_pos) sheet_id, field_pos,
  regexp_replace(field, '^\s+|\s+$', '', 'g') AS field
FROM sheet_fields ORDER BY sheet_id, field_pos
