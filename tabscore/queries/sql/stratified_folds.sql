SELECT survey_id, qualified_status,
  (3 * (row_number() OVER (PARTITION BY qualified_status ORDER BY survey_id) - 1)
    // count(*) OVER (PARTITION BY qualified_status))::INT AS fold
FROM clean_surveys
