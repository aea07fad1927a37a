WITH t AS ({{scan_backup_tree}}),
d AS ({{detect_roles}}),
cyl AS (SELECT DISTINCT site, host_dir, host FROM d WHERE role = 'cyl'),
c AS (
  SELECT t.* FROM t JOIN cyl USING (site, host_dir, host)
  WHERE file = 'cron/daemon' AND NOT starts_with(line, '#') AND len(string_split(line, ' ')) >= 7),
f AS (
  SELECT site, host_dir, host, line_no, 'cyl_days_to_keep' AS field, line FROM c
  WHERE contains(line, 'cylinder-cleanup.sh')
  UNION ALL
  SELECT site, host_dir, host, line_no, 'cyl_fragments_to_keep', line FROM c
  WHERE contains(line, 'cylinder-cleanup-fragments.sh'))
SELECT site, host_dir, host, field,
  arg_max_null(trim(string_split(line, ' ')[7], '-'), line_no) AS value
FROM f GROUP BY site, host_dir, host, field
