WITH l AS ({{part_latest_stacks}}),
e AS (
  SELECT stack_id, unnest(outputs) AS o, generate_subscripts(outputs, 1) AS pos
  FROM l WHERE stack_status <> 'DELETE_COMPLETE')
SELECT stack_id, split_part(stack_id, '/', 2) AS stack_name, o.OutputKey AS output_key,
  arg_max_null(o.OutputValue, pos) AS output_value
FROM e GROUP BY stack_id, o.OutputKey
