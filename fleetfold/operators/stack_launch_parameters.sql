WITH p AS ({{stack_parameters}})
SELECT parameter_key, parameter_value, CAST(count(DISTINCT stack_id) AS BIGINT) AS n_stacks
FROM p GROUP BY parameter_key, parameter_value
