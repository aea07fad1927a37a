WITH b AS (SELECT DISTINCT * FROM ({{build_inventory}})),
sec AS (
  SELECT sheet_id, market, section,
    '[' || section || ']' || chr(10)
      || coalesce(string_agg(member || chr(10), '' ORDER BY member), '') || chr(10) AS txt
  FROM b GROUP BY sheet_id, market, section)
SELECT sheet_id, market, 'production_' || lower(market) AS path,
  string_agg(txt, '' ORDER BY section) AS content
FROM sec GROUP BY sheet_id, market
