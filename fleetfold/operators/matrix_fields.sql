SELECT sheet_id, field_pos,
  regexp_replace(field, '^\s+|\s+$', '', 'g') AS field,
  CASE WHEN server_type IS NULL OR regexp_replace(server_type, '^\s+|\s+$', '', 'g') = '' THEN ['all']
       ELSE list_filter(list_transform(string_split(server_type, ','),
                        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') END AS scope,
  CASE WHEN default_value IS NULL OR default_value IN ('', 'nan') THEN NULL ELSE default_value END AS default_value,
  coalesce(lower(regexp_replace(mandatory, '^\s+|\s+$', '', 'g')) IN ('true', '1'), false) AS mandatory
FROM sheet_fields
