-- Operation phases per stack: runs of equal status in (observed_at, seq) order; an in-progress
-- run ends at the first poll of the next run, whose status is its outcome.
WITH polls AS (
  SELECT DISTINCT ON (seq) stack_id, observed_at, seq, stack_status FROM stack_events
), flagged AS (
  SELECT *,
    CASE WHEN lag(stack_status) OVER w IS NOT DISTINCT FROM stack_status
         AND row_number() OVER w > 1 THEN 0 ELSE 1 END AS starts
  FROM polls
  WINDOW w AS (PARTITION BY stack_id ORDER BY observed_at, seq)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY stack_id ORDER BY observed_at, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
), runs AS (
  SELECT stack_id, run, max(stack_status) AS stack_status, min(observed_at) AS started_at,
    count(*) AS n_polls
  FROM numbered GROUP BY stack_id, run
)
SELECT r.stack_id, split_part(r.stack_id, '/', 2) AS stack_name, CAST(r.run AS BIGINT) AS run,
  regexp_replace(r.stack_status, '_IN_PROGRESS$', '') AS operation,
  r.started_at, n.started_at AS ended_at, n.stack_status AS outcome,
  date_diff('microsecond', r.started_at, n.started_at) / 1000000.0 AS seconds,
  CAST(r.n_polls AS BIGINT) AS n_polls
FROM runs r LEFT JOIN runs n ON n.stack_id = r.stack_id AND n.run = r.run + 1
WHERE r.stack_status LIKE '%\_IN\_PROGRESS' ESCAPE '\'
