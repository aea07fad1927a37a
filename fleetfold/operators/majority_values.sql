WITH s AS ({{part_filled}}),
c AS (
  SELECT sheet_id, 'global' AS level, NULL::VARCHAR AS market, field_pos, value, count(*) AS votes
  FROM s GROUP BY sheet_id, field_pos, value
  UNION ALL
  SELECT sheet_id, 'market', market, field_pos, value, count(*)
  FROM s GROUP BY sheet_id, market, field_pos, value),
t AS (SELECT *, sum(votes) OVER (PARTITION BY sheet_id, level, market, field_pos) AS n FROM c)
SELECT sheet_id, level, market, field_pos, value, CAST(votes AS BIGINT) AS votes, CAST(n AS BIGINT) AS n_hosts
FROM t WHERE 2 * votes > n
