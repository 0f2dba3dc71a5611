SELECT survey_id,
  list(coalesce(a.value > b.value, false) ORDER BY a.field_name, b.field_name) AS is_greater,
  list(coalesce(a.value < b.value, false) ORDER BY a.field_name, b.field_name) AS is_less
FROM survey_numbers a JOIN survey_numbers b USING (survey_id)
WHERE a.field_name <> b.field_name
GROUP BY survey_id
