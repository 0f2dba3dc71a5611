WITH errors AS (
  SELECT file_id, 1 AS rule_no, 'required' AS rule, field_name FROM required_columns
  WHERE NOT present
  UNION ALL
  SELECT file_id, 2, 'numeric', field_name FROM upload_answers
  WHERE kind = 'measure' AND text IS NOT NULL AND number IS NULL
  UNION ALL
  SELECT file_id, 3, 'range', field_name FROM upload_answers
  WHERE kind = 'measure' AND (number < min_value OR number > max_value)
  UNION ALL
  SELECT file_id, 4, 'domain', field_name FROM upload_answers
  WHERE kind = 'category' AND (text IS NULL OR NOT list_contains(allowed_values, text))
), first_errors AS (
  SELECT file_id, rule, field_name FROM errors JOIN field_rules USING (field_name)
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY rule_no, field_no) = 1
)
SELECT file_id, rule IS NULL AS passed, rule AS first_rule, field_name AS first_field,
  (SELECT count(*) FROM upload_records r WHERE r.file_id = files.file_id) AS n_records,
  (SELECT count(*) FROM upload_answers a WHERE a.file_id = files.file_id AND is_null)
    AS null_answers,
  (SELECT count(*) - count(DISTINCT r) FROM upload_records r WHERE r.file_id = files.file_id)
    AS duplicates
FROM (SELECT DISTINCT file_id FROM survey_lines) files LEFT JOIN first_errors USING (file_id)
