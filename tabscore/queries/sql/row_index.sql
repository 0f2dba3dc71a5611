SELECT survey_id, row_number() OVER (ORDER BY submitted_at NULLS LAST, survey_id) - 1 AS row_index
FROM surveys
