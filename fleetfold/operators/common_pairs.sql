WITH n AS ({{part_normalized_settings}}),
hc AS (SELECT sheet_id, count(DISTINCT host_pos) AS nh FROM sheet_cells GROUP BY sheet_id),
names AS ({{part_field_names}}),
p AS (SELECT sheet_id, field_pos, min(value) AS value, count(value) AS nv, count(DISTINCT value) AS nd
      FROM n GROUP BY sheet_id, field_pos)
SELECT p.sheet_id, p.field_pos, names.field, p.value
FROM p JOIN hc USING (sheet_id) LEFT JOIN names USING (sheet_id, field_pos)
WHERE nd = 1 AND nv = nh
