WITH kv AS ({{scan_kv_templates}}),
l AS (
  SELECT TRY_CAST(regexp_extract(file_path, '(?:^|/)templates/([^/]+)/[^/]+$', 1) AS BIGINT) AS sheet_id,
    key, value,
    CASE WHEN regexp_extract(file_path, '[^/]*$') = 'host.tpt' THEN 0 ELSE 1 END AS priority
  FROM kv WHERE regexp_extract(file_path, '[^/]*$') IN ('host.tpt', 'group.tpt')),
m AS (SELECT sheet_id, key, arg_min_null(value, priority) AS value FROM l GROUP BY sheet_id, key),
last AS (SELECT sheet_id, max(field_pos) AS last_pos FROM sheet_fields GROUP BY sheet_id),
new AS (
  SELECT m.* FROM m JOIN last USING (sheet_id)
  WHERE NOT EXISTS (
    SELECT 1 FROM sheet_fields f
    WHERE f.sheet_id = m.sheet_id AND regexp_replace(f.field, '^\s+|\s+$', '', 'g') = m.key))
SELECT n.sheet_id,
  CAST(last.last_pos + row_number() OVER (PARTITION BY n.sheet_id ORDER BY n.key) AS INTEGER) AS field_pos,
  n.key AS field, 'all' AS scope,
  CASE WHEN n.value <> '' THEN n.value END AS default_value, n.value <> '' AS mandatory
FROM new n JOIN last USING (sheet_id)
