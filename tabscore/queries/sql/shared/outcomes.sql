-- The logged predictions about known surveys, with the truth.
SELECT model_name, scored_at, business_id, qualified_status AS actual, prediction,
  if(isnan(probability), NULL, probability) AS score,
  if(isnan(estimated_sales), NULL, estimated_sales) AS estimate, daily_sales
FROM prediction_log JOIN clean_surveys USING (survey_id)
