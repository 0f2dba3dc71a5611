-- One row per distinct application and answer, prepared with the state of the surveys.
SELECT application_id, field_name, coalesce((value - mean) / nullif(std, 0), 0) AS x
FROM application_numbers LEFT JOIN scalers USING (field_name)
UNION ALL
SELECT application_id, field_name, code
FROM application_texts LEFT JOIN vocabularies USING (field_name, filled)
