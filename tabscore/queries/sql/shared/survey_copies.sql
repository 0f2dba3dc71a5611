-- Each survey that equals one with a smaller id.
SELECT unnest(ids[2:]) AS survey_id, ids[1] AS original_survey_id, len(ids) AS group_size
FROM (
  SELECT * EXCLUDE (survey_id), list(survey_id ORDER BY survey_id) AS ids
  FROM clean_surveys GROUP BY ALL)
