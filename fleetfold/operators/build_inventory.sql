WITH inv AS ({{scan_inventory_templates}}),
t AS (
  SELECT TRY_CAST(regexp_extract(file_path, '(?:^|/)templates/([^/]+)/[^/]+$', 1) AS BIGINT) AS sheet_id,
    section,
    CASE WHEN key IS NOT NULL AND value IS NOT NULL AND value <> '' THEN key || ' = ' || value
         ELSE key END AS member
  FROM inv WHERE regexp_extract(file_path, '[^/]*$') = 'hosts.ini'),
h AS (
  SELECT sheet_id, host_pos,
    coalesce(max(CASE WHEN field_pos = 0 AND value IS NOT NULL AND value NOT IN ('', 'nan') THEN value END),
             max(host)) AS member,
    max(CASE WHEN field_pos = 3 AND value IS NOT NULL AND value NOT IN ('', 'nan') THEN value END) AS market
  FROM sheet_cells GROUP BY sheet_id, host_pos),
mk AS (SELECT DISTINCT sheet_id, market FROM h WHERE market IS NOT NULL),
er AS ({{explode_roles}})
SELECT DISTINCT * FROM (
  SELECT t.sheet_id, mk.market, t.section, t.member FROM t JOIN mk USING (sheet_id)
  UNION ALL
  SELECT t.sheet_id, mk.market, t.section, NULL FROM t JOIN mk USING (sheet_id)
  UNION ALL
  SELECT er.sheet_id, h.market, upper(er.role), h.member
  FROM er JOIN h USING (sheet_id, host_pos) WHERE h.market IS NOT NULL
  UNION ALL
  SELECT * FROM ({{group_hierarchy}}))
