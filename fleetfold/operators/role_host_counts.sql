WITH er AS ({{explode_roles}}),
m AS (
  SELECT sheet_id, host_pos,
    CASE WHEN value IS NULL OR value IN ('', 'nan') THEN NULL ELSE value END AS market
  FROM sheet_cells WHERE field_pos = 3)
SELECT er.sheet_id, m.market, er.role, CAST(count(DISTINCT er.host_pos) AS BIGINT) AS n_hosts
FROM er LEFT JOIN m USING (sheet_id, host_pos) GROUP BY er.sheet_id, m.market, er.role
