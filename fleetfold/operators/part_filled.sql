WITH f AS (SELECT DISTINCT ON (sheet_id, field_pos) * FROM ({{matrix_fields}}) ORDER BY sheet_id, field_pos),
hr AS ({{part_host_roles}}),
sfx AS (
  SELECT sheet_id, list(DISTINCT regexp_extract(r, '([^_]*)$', 1)) AS sfx
  FROM (SELECT sheet_id, unnest(roles) AS r FROM hr) GROUP BY sheet_id),
n AS (
  SELECT sheet_id, host_pos, field_pos, host,
    CASE WHEN value IS NULL OR value = '' OR value = 'nan' THEN NULL
         WHEN lower(value) IN ('true', 'false') THEN lower(value) ELSE value END AS value
  FROM sheet_cells WHERE field_pos >= 6),
j AS (
  SELECT n.sheet_id, n.host_pos, n.field_pos, n.host, n.value, f.default_value AS dflt,
    coalesce(f.scope, ['all']) AS scope, coalesce(hr.roles, []) AS roles, hr.tech AS tech,
    hr.market AS market, coalesce(sfx.sfx, []) AS sfx
  FROM n LEFT JOIN f USING (sheet_id, field_pos) LEFT JOIN hr USING (sheet_id, host_pos)
  LEFT JOIN sfx USING (sheet_id)),
u AS (
  SELECT *, (value IS NULL AND dflt IS NOT NULL AND (
      coalesce(len(list_filter(scope, lambda s: list_contains(roles, tech || '_' || s))) > 0, false)
      OR len(list_filter(scope, lambda s: list_contains(sfx, s))) = 0)) AS use_default
  FROM j)
SELECT sheet_id, host_pos, field_pos, host,
  CASE WHEN use_default THEN dflt ELSE value END AS value, use_default AS filled, market
FROM u
