WITH d AS ({{detect_roles}}),
a AS ({{parse_process_args}}),
tcs AS (SELECT site, host_dir, host, min(line_no) AS l FROM d WHERE role = 'tcs' GROUP BY site, host_dir, host),
ln AS (
  SELECT site, host_dir, host, line_no,
    max(value) FILTER (WHERE key = 'certificate-file') AS cert,
    max(value) FILTER (WHERE key = 'private-key-file') AS pkey,
    bool_or(key = 'certificate-file') AS hc, bool_or(key = 'private-key-file') AS hk
  FROM a GROUP BY site, host_dir, host, line_no),
last AS (
  SELECT ln.site, ln.host_dir, ln.host,
    arg_max_null(cert, ln.line_no) AS cert, arg_max_null(pkey, ln.line_no) AS pkey
  FROM ln JOIN tcs USING (site, host_dir, host)
  WHERE hc AND hk AND ln.line_no >= tcs.l GROUP BY ln.site, ln.host_dir, ln.host)
SELECT site, host_dir, host, 'ssl_cert_dir' AS field,
  CASE WHEN contains(cert, '/') THEN regexp_extract(cert, '^(.*)/[^/]*$', 1) ELSE '' END AS value FROM last
UNION ALL
SELECT site, host_dir, host, 'ssl_cert_file', regexp_extract(cert, '[^/]*$') FROM last
UNION ALL
SELECT site, host_dir, host, 'ssl_key_dir',
  CASE WHEN contains(pkey, '/') THEN regexp_extract(pkey, '^(.*)/[^/]*$', 1) ELSE '' END FROM last
UNION ALL
SELECT site, host_dir, host, 'ssl_key_file', regexp_extract(pkey, '[^/]*$') FROM last
