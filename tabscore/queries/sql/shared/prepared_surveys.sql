-- One row per survey and answer, filled and scaled or encoded.
SELECT survey_id, qualified_status, field_name, coalesce((value - mean) / nullif(std, 0), 0) AS x
FROM survey_numbers JOIN scalers USING (field_name)
UNION ALL
SELECT survey_id, qualified_status, field_name, code
FROM survey_texts JOIN vocabularies USING (field_name, filled)
