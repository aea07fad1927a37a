WITH h AS (
  SELECT sheet_id, host_pos,
    coalesce(max(CASE WHEN field_pos = 0 AND value IS NOT NULL AND value NOT IN ('', 'nan') THEN value END),
             max(host)) AS member,
    max(CASE WHEN field_pos = 3 AND value IS NOT NULL AND value NOT IN ('', 'nan') THEN value END) AS market,
    max(CASE WHEN field_pos = 4 AND value IS NOT NULL AND value NOT IN ('', 'nan') THEN value END) AS submarket
  FROM sheet_cells GROUP BY sheet_id, host_pos),
hs AS (SELECT sheet_id, bool_or(submarket IS NOT NULL) AS has_sub FROM h GROUP BY sheet_id),
x AS (SELECT h.*, hs.has_sub FROM h JOIN hs USING (sheet_id) WHERE market IS NOT NULL)
SELECT sheet_id, market, market AS section, member FROM x WHERE NOT has_sub OR submarket IS NULL
UNION
SELECT sheet_id, market, market || ':children', submarket FROM x WHERE has_sub AND submarket IS NOT NULL
UNION
SELECT sheet_id, market, submarket, member FROM x WHERE has_sub AND submarket IS NOT NULL
