WITH x AS (
  SELECT *, regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(\d{8})', 1) AS tok
  FROM session_records),
h AS (
  SELECT *, CASE WHEN tok <> '' THEN make_timestamp(2000 + CAST(substr(tok, 1, 2) AS BIGINT),
      CAST(substr(tok, 3, 2) AS BIGINT), CAST(substr(tok, 5, 2) AS BIGINT),
      CAST(substr(tok, 7, 2) AS BIGINT), 0, 0) END AS file_hour
  FROM x)
SELECT source_file, min(file_hour) AS file_hour, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT session_id) AS BIGINT) AS n_sessions,
  CAST(count(DISTINCT session_id) FILTER (WHERE start_time < file_hour) AS BIGINT) AS n_late,
  min(start_time) AS first_start, max(start_time) AS last_start
FROM h GROUP BY source_file
