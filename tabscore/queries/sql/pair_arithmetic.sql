SELECT survey_id,
  list(a.value + b.value ORDER BY a.field_name, b.field_name) AS sums,
  list(a.value - b.value ORDER BY a.field_name, b.field_name) AS differences,
  list(a.value * b.value ORDER BY a.field_name, b.field_name) AS products
FROM survey_numbers a JOIN survey_numbers b USING (survey_id)
WHERE a.field_name < b.field_name
GROUP BY survey_id
