SELECT field_name, value, count(*) AS n_rows, min(survey_id) AS first_survey_id
FROM survey_texts JOIN field_rules USING (field_name)
WHERE value IS NULL OR NOT list_contains(allowed_values, value)
GROUP BY field_name, value
