WITH kv AS ({{scan_kv_templates}}),
l AS (
  SELECT regexp_extract(file_path, '(?:^|/)templates/([^/]+)/[^/]+$', 1) AS site, key, value,
    CASE WHEN regexp_extract(file_path, '[^/]*$') = 'host.tpt' THEN 0 ELSE 1 END AS priority
  FROM kv WHERE regexp_extract(file_path, '[^/]*$') IN ('host.tpt', 'group.tpt')),
m AS (SELECT site, key, arg_min_null(value, priority) AS value FROM l GROUP BY site, key)
SELECT site, key, value FROM m WHERE value <> ''
