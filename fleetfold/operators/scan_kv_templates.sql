WITH kv AS (
  SELECT file_path, line_no,
    regexp_replace(split_part(line, ':', 1), '^\s+|\s+$', '', 'g') AS key,
    regexp_replace(substr(line, strpos(line, ':') + 1), '^\s+|\s+$', '', 'g') AS value
  FROM template_lines
  WHERE ends_with(file_path, '.tpt') AND contains(line, ':') AND NOT starts_with(line, '#'))
SELECT file_path, key, arg_max_null(value, line_no) AS value, max(line_no) AS line_no
FROM kv GROUP BY file_path, key
