SELECT CAST(count(DISTINCT session_id) AS BIGINT) AS n FROM session_records
WHERE probe IS NULL OR regexp_replace(probe, '^\s+|\s+$', '', 'g') = ''
