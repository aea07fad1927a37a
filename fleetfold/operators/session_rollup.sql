WITH d AS (SELECT DISTINCT ON (session_id) * FROM session_records WHERE flag = 'False' ORDER BY session_id)
SELECT subscriber,
  CAST(count(*) FILTER (WHERE conn_type = 'New Connection') AS BIGINT) AS new_connections,
  sum(coalesce(TRY_CAST(regexp_replace(bearers, '^\s+|\s+$', '', 'g') AS DOUBLE), 0)) AS bearers
FROM d GROUP BY subscriber ORDER BY subscriber
