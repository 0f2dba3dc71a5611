SELECT survey_id, list(x ORDER BY feature_no) AS features
FROM generated_values JOIN generated_list USING (feature)
GROUP BY survey_id
