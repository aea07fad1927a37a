WITH t AS ({{scan_backup_tree}}),
z AS (
  SELECT site, host_dir, host, arg_min(line, line_no) AS line FROM t
  WHERE file = 'sys_info/pre_upgrade_info.txt' AND contains(line, 'zoneinfo')
  GROUP BY site, host_dir, host)
SELECT site, host_dir, host, 'timezone' AS field,
  regexp_replace(array_to_string(string_split(line, '/')[-2:], '/'), '^\s+|\s+$', '', 'g') AS value
FROM z
