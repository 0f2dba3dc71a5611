SELECT *
FROM (
  PIVOT (SELECT * FROM survey_numbers JOIN scalers USING (field_name)) ON field_name IN (
    'age', 'years_experience', 'years_location', 'weekday_hours', 'weekend_hours',
    'total_inventory', 'monthly_purchases', 'daily_sales', 'monthly_revenue', 'total_employees')
  USING max(coalesce(value, mean)) GROUP BY survey_id)
JOIN (
  PIVOT (SELECT * FROM survey_texts) ON field_name IN (
    'business_type', 'location_type', 'ownership_type', 'education_level', 'customer_segment',
    'payment_methods', 'business_registration')
  USING max(filled) GROUP BY survey_id) USING (survey_id)
JOIN (
  SELECT survey_id, (count(*) FILTER (is_missing AND n_present IS DISTINCT FROM 0))::INT AS n_filled
  FROM survey_checks LEFT JOIN scalers USING (field_name)
  GROUP BY survey_id) USING (survey_id)
