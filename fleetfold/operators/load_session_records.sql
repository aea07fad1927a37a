WITH d AS (SELECT DISTINCT ON (session_id) * FROM session_records ORDER BY session_id),
x AS (
  SELECT *, TRY_CAST(regexp_replace(bearers, '^\s+|\s+$', '', 'g') AS DOUBLE) AS bearers_n,
    regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(\d{8})', 1) AS tok
  FROM d),
h AS (
  SELECT *, CASE WHEN tok <> '' THEN make_timestamp(2000 + CAST(substr(tok, 1, 2) AS BIGINT),
      CAST(substr(tok, 3, 2) AS BIGINT), CAST(substr(tok, 5, 2) AS BIGINT),
      CAST(substr(tok, 7, 2) AS BIGINT), 0, 0) END AS file_hour
  FROM x)
SELECT session_id, source_file, start_time, end_time, cell_id, conn_type, subscriber, probe, flag,
  bearers, bearers_n, file_hour, start_time < file_hour AS late
FROM h
