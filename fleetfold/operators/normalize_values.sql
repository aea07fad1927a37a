SELECT sheet_id, host_pos, field_pos, host,
  CASE WHEN value IS NULL OR value = '' OR value = 'nan' THEN NULL
       WHEN lower(value) IN ('true', 'false') THEN lower(value) ELSE value END AS value
FROM sheet_cells
