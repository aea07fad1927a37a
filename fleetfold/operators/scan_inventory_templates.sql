WITH l AS (
  SELECT file_path, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
  FROM template_lines WHERE ends_with(file_path, '.ini')),
k AS (SELECT * FROM l WHERE t <> '' AND NOT starts_with(t, '#') AND NOT starts_with(t, ';')),
s AS (
  SELECT *, regexp_matches(t, '^\[.*\]$') AS is_h,
    CASE WHEN regexp_matches(t, '^\[.*\]$') THEN regexp_extract(t, '^\[(.*)\]$', 1) END AS h
  FROM k),
c AS (
  SELECT *, last_value(h IGNORE NULLS) OVER (
      PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS section
  FROM s),
e AS (
  SELECT file_path, section, line_no,
    regexp_replace(regexp_extract(t, '^([^=:]*)', 1), '^\s+|\s+$', '', 'g') AS key,
    CASE WHEN regexp_matches(t, '[=:]')
         THEN regexp_replace(regexp_extract(t, '^[^=:]*[=:](.*)$', 1), '^\s+|\s+$', '', 'g') END AS value
  FROM c WHERE NOT is_h AND section IS NOT NULL),
el AS (
  SELECT file_path, section, key, arg_max_null(value, line_no) AS value, max(line_no) AS line_no
  FROM e GROUP BY file_path, section, key),
hs AS (SELECT DISTINCT file_path, section FROM c WHERE is_h)
SELECT file_path, section, key, value, line_no FROM el
UNION ALL
SELECT file_path, section, NULL, NULL, NULL FROM hs
WHERE NOT EXISTS (SELECT 1 FROM el WHERE el.file_path = hs.file_path AND el.section = hs.section)
