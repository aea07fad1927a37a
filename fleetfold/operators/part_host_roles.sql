SELECT sheet_id, host_pos, tech, market,
  coalesce(list_filter(list_transform(string_split(st, ','),
           lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), []) AS roles
FROM (
  SELECT sheet_id, host_pos,
    max(CASE WHEN field_pos = 5 AND value IS NOT NULL AND value NOT IN ('', 'nan') THEN value END) AS st,
    max(CASE WHEN field_pos = 6 THEN regexp_replace(value, '^\s+|\s+$', '', 'g') END) AS tech,
    max(CASE WHEN field_pos = 3 AND value IS NOT NULL AND value NOT IN ('', 'nan') THEN value END) AS market
  FROM sheet_cells GROUP BY sheet_id, host_pos)
