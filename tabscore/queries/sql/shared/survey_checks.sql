-- One row per survey and answer: whether it is missing, and whether it breaks its rule.
SELECT survey_id, field_name, field_no, value IS NULL AS is_missing,
  coalesce(value < min_value OR value > max_value, false) AS fails
FROM survey_numbers JOIN field_rules USING (field_name)
UNION ALL
SELECT survey_id, field_name, field_no, value IS NULL,
  value IS NULL OR NOT list_contains(allowed_values, value)
FROM survey_texts JOIN field_rules USING (field_name)
