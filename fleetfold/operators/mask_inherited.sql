WITH s AS ({{part_filled}}),
c AS (
  SELECT sheet_id, field_pos, value, count(*) AS votes,
    sum(count(*)) OVER (PARTITION BY sheet_id, field_pos) AS n
  FROM s GROUP BY sheet_id, field_pos, value),
m AS (SELECT sheet_id, field_pos, value AS mv FROM c WHERE 2 * votes > n AND value IS NOT NULL)
SELECT s.sheet_id, s.host_pos, s.field_pos,
  CASE WHEN s.value = m.mv THEN NULL ELSE s.value END AS value
FROM s LEFT JOIN m USING (sheet_id, field_pos)
