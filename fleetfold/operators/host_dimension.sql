SELECT sheet_id, host_pos, max(host) AS host,
  max(CASE WHEN field_pos = 0 AND value NOT IN ('', 'nan') THEN value END) AS inventory_hostname,
  max(CASE WHEN field_pos = 1 AND value NOT IN ('', 'nan') THEN value END) AS app_rpm,
  max(CASE WHEN field_pos = 2 AND value NOT IN ('', 'nan') THEN value END) AS svc_rpm,
  max(CASE WHEN field_pos = 3 AND value NOT IN ('', 'nan') THEN value END) AS market,
  max(CASE WHEN field_pos = 4 AND value NOT IN ('', 'nan') THEN value END) AS submarket,
  max(CASE WHEN field_pos = 5 AND value NOT IN ('', 'nan') THEN value END) AS server_type,
  max(CASE WHEN field_pos = 6 AND value NOT IN ('', 'nan') THEN value END) AS vdr_tech
FROM sheet_cells GROUP BY sheet_id, host_pos
