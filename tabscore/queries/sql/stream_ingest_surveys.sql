SELECT survey_id, submitted_at::DATE AS submitted_day,
  * EXCLUDE (survey_id, business_id, submitted_at, remarks, failed_fields)
FROM clean_surveys JOIN survey_routes USING (survey_id)
