-- One row per file and required field.
SELECT file_id, field_name, count(column_no) > 0 AS present, count(column_no)::INT AS n_matches,
  min(column_no) AS column_no, arg_min(header_name, column_no) AS header_name
FROM (
  SELECT file_id, unnest((SELECT list(field_name) FROM field_rules)) AS field_name
  FROM survey_lines WHERE line_no = 1)
LEFT JOIN header_columns USING (file_id, field_name)
GROUP BY file_id, field_name
