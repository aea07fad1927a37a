WITH l AS ({{part_latest_stacks}})
SELECT stack_id, split_part(stack_id, '/', 2) AS stack_name, stack_status, observed_at,
  NOT starts_with(stack_status, 'DELETE') AS deletable,
  CAST(coalesce(len(stack_parameters), 0) AS INTEGER) AS n_parameters
FROM l WHERE stack_status <> 'DELETE_COMPLETE'
