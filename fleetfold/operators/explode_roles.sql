WITH st AS (
  SELECT sheet_id, host_pos, host, value FROM sheet_cells
  WHERE field_pos = 5 AND value IS NOT NULL AND value NOT IN ('', 'nan')),
r AS (
  SELECT sheet_id, host_pos, host,
    regexp_replace(unnest(string_split(value, ',')), '^\s+|\s+$', '', 'g') AS role
  FROM st)
SELECT DISTINCT sheet_id, host_pos, host, role, regexp_extract(role, '([^_]*)$', 1) AS role_suffix
FROM r WHERE role <> ''
