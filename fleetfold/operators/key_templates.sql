WITH s AS ({{part_filled}}),
k AS (
  SELECT *, coalesce(trim(split_part(value, '-', 1), '"') = host, false) AS ok,
    replace(value, host, '"{{ inventory_hostname }}"') AS tv
  FROM s)
SELECT sheet_id, 'global' AS level, NULL::VARCHAR AS market, field_pos, arg_min(tv, host_pos) AS value
FROM k GROUP BY sheet_id, field_pos HAVING bool_and(ok)
UNION ALL
SELECT sheet_id, 'market', market, field_pos, arg_min(tv, host_pos)
FROM k GROUP BY sheet_id, market, field_pos HAVING bool_and(ok)
