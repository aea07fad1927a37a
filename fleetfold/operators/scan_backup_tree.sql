WITH p AS (
  SELECT regexp_extract(file_path, '(?:^|/)site-([^/]+)/([^/]+)/([^/]+/[^/]+)$', 1) AS site,
    regexp_extract(file_path, '(?:^|/)site-([^/]+)/([^/]+)/([^/]+/[^/]+)$', 2) AS host_dir,
    regexp_extract(file_path, '(?:^|/)site-([^/]+)/([^/]+)/([^/]+/[^/]+)$', 3) AS file,
    line_no, line
  FROM backup_lines)
SELECT site, host_dir, array_to_string(string_split(host_dir, '_')[1:2], '_') AS host, file, line_no, line
FROM p
WHERE file IN ('sys_info/pre_upgrade_info.txt', 'etc/config.ini', 'cron/daemon', 'etc/tcaccess.ini')
