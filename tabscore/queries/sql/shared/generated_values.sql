-- One row per survey and training feature.
SELECT survey_id, qualified_status, feature, sum(x) AS x
FROM prepared_surveys
JOIN (SELECT feature, unnest(inputs) AS field_name FROM generated_list) USING (field_name)
GROUP BY ALL
