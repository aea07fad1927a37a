WITH t AS ({{scan_backup_tree}}),
c AS (SELECT * FROM t WHERE file = 'etc/config.ini'),
tech AS (
  SELECT site, host_dir, host,
    CASE WHEN bool_or(contains(lower(line), 'lte')) THEN 'lte'
         WHEN bool_or(contains(lower(line), 'umts')) THEN 'umts'
         WHEN bool_or(contains(lower(line), 'gsm')) THEN 'gsm' END AS tech
  FROM c GROUP BY site, host_dir, host),
lab AS (
  SELECT c.site, c.host_dir, c.host, c.line_no, c.line, tech.tech
  FROM c JOIN tech USING (site, host_dir, host)
  WHERE tech.tech IS NOT NULL AND NOT starts_with(c.line, '#') AND contains(c.line, 'label=')),
r AS (
  SELECT *, 'cyl' AS role FROM lab WHERE contains(line, 'cylinderd_COMMON_' || upper(tech))
  UNION ALL SELECT *, 'tcs' FROM lab WHERE contains(line, 'TcsTcpServer_COMMON_' || upper(tech))
  UNION ALL SELECT *, 'etl' FROM lab WHERE contains(line, 'processor-common-' || tech)
  UNION ALL SELECT *, 'lsr' FROM lab WHERE contains(line, 'LSR_Server_COMMON_' || upper(tech)))
SELECT site, host_dir, host, 'common_' || tech AS vdr_tech, role, CAST(min(line_no) AS INTEGER) AS line_no
FROM r GROUP BY site, host_dir, host, tech, role
