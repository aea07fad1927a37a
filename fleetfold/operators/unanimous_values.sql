WITH s AS ({{part_filled}}),
names AS ({{part_field_names}}),
g AS (
  SELECT sheet_id, 'global' AS level, NULL::VARCHAR AS market, field_pos,
    min(value) AS value, count(DISTINCT value) AS nd
  FROM s GROUP BY sheet_id, field_pos
  UNION ALL
  SELECT sheet_id, 'market', market, field_pos, min(value), count(DISTINCT value)
  FROM s GROUP BY sheet_id, market, field_pos)
SELECT g.sheet_id, g.level, g.market, g.field_pos, names.field, g.value
FROM g LEFT JOIN names USING (sheet_id, field_pos) WHERE nd = 1
