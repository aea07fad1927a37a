WITH t AS ({{scan_backup_tree}}),
a AS (
  SELECT site, host_dir, host, line_no,
    TRY_CAST(regexp_extract(line, '^(\d+)/args=', 1) AS INTEGER) AS process,
    regexp_extract(line, '^\d+/args=(.*)$', 1) AS rest
  FROM t WHERE file = 'etc/config.ini' AND NOT starts_with(line, '#') AND regexp_matches(line, '^\d+/args=')),
p AS (
  SELECT site, host_dir, host, line_no, process, unnest(string_split(rest, '|')) AS part,
    generate_subscripts(string_split(rest, '|'), 1) AS pos
  FROM a),
kv AS (
  SELECT *,
    regexp_replace(regexp_replace(split_part(part, '=', 1), '^[\s"]+|[\s"]+$', '', 'g'), '^-+', '') AS key,
    CASE WHEN contains(part, '=')
         THEN regexp_replace(regexp_extract(part, '^[^=]*=(.*)$', 1), '^[\s"]+|[\s"]+$', '', 'g') END AS value
  FROM p WHERE part <> '')
SELECT site, host_dir, host, line_no, process, key, arg_max_null(value, pos) AS value
FROM kv GROUP BY site, host_dir, host, line_no, process, key
