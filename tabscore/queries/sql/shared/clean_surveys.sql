-- Surveys with trimmed text, missing values as null, and their label.
SELECT survey_id, business_id, submitted_at,
  if(isnan(age), NULL, age) AS age,
  if(isnan(years_experience), NULL, years_experience) AS years_experience,
  if(isnan(years_location), NULL, years_location) AS years_location,
  if(isnan(weekday_hours), NULL, weekday_hours) AS weekday_hours,
  if(isnan(weekend_hours), NULL, weekend_hours) AS weekend_hours,
  if(isnan(total_inventory), NULL, total_inventory) AS total_inventory,
  if(isnan(monthly_purchases), NULL, monthly_purchases) AS monthly_purchases,
  if(isnan(daily_sales), NULL, daily_sales) AS daily_sales,
  if(isnan(monthly_revenue), NULL, monthly_revenue) AS monthly_revenue,
  if(isnan(total_employees), NULL, total_employees) AS total_employees,
  nullif(regexp_replace(COLUMNS([
    'business_type', 'location_type', 'ownership_type', 'education_level', 'customer_segment',
    'payment_methods', 'business_registration', 'remarks']),
    '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
  if(daily_sales >= 5000 AND NOT isnan(daily_sales), 1, 0) AS qualified_status
FROM surveys
