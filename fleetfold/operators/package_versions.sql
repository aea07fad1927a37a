WITH s AS (SELECT DISTINCT sheet_id FROM sheet_cells),
p AS (SELECT * FROM (VALUES ('app_rpm', 1), ('svc_rpm', 2)) t(package, pos)),
v AS (SELECT sheet_id, field_pos, value FROM sheet_cells
      WHERE value IS NOT NULL AND value NOT IN ('', 'nan'))
SELECT s.sheet_id, p.package, max(v.value) AS chosen, CAST(count(DISTINCT v.value) AS BIGINT) AS n_distinct
FROM s CROSS JOIN p LEFT JOIN v ON v.sheet_id = s.sheet_id AND v.field_pos = p.pos
GROUP BY s.sheet_id, p.package
