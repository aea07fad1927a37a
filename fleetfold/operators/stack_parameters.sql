WITH l AS ({{part_latest_stacks}}),
e AS (
  SELECT stack_id, unnest(stack_parameters) AS p, generate_subscripts(stack_parameters, 1) AS pos
  FROM l WHERE stack_status <> 'DELETE_COMPLETE')
SELECT stack_id, CAST(pos - 1 AS INTEGER) AS pos, p.ParameterKey AS parameter_key,
  p.ParameterValue AS parameter_value
FROM e
