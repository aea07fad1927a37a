WITH d AS (SELECT DISTINCT session_id, probe FROM session_records)
SELECT probe, CAST(count(*) AS BIGINT) AS n,
  probe IS NULL OR regexp_replace(probe, '^\s+|\s+$', '', 'g') = '' AS blank
FROM d GROUP BY probe
