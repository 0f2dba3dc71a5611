SELECT (row_number() OVER (ORDER BY survey_id) - 1)::INT AS row_no, survey_id, daily_sales,
  qualified_status
FROM clean_surveys
QUALIFY row_no < 10
