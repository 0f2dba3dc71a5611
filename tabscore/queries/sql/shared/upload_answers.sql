-- One row per record and answer, also where the file lacks the column.
SELECT file_id, line_no, field_rules.*, text, number,
  CASE kind WHEN 'measure' THEN number IS NULL ELSE text IS NULL END AS is_null
FROM (
  SELECT file_id, line_no, unnest((SELECT list(field_name) FROM field_rules)) AS field_name
  FROM body_lines WHERE NOT rejected)
JOIN field_rules USING (field_name)
LEFT JOIN (SELECT * FROM upload_cells WHERE counts) USING (file_id, line_no, field_name)
