SELECT application_id, prediction, probability,
  if(isnan(age), NULL, age) AS original_age,
  if(isnan(years_experience), NULL, years_experience) AS original_years_experience,
  if(isnan(years_location), NULL, years_location) AS original_years_location,
  if(isnan(weekday_hours), NULL, weekday_hours) AS original_weekday_hours,
  if(isnan(weekend_hours), NULL, weekend_hours) AS original_weekend_hours,
  if(isnan(total_inventory), NULL, total_inventory) AS original_total_inventory,
  if(isnan(monthly_purchases), NULL, monthly_purchases) AS original_monthly_purchases,
  if(isnan(daily_sales), NULL, daily_sales) AS original_daily_sales,
  if(isnan(monthly_revenue), NULL, monthly_revenue) AS original_monthly_revenue,
  if(isnan(total_employees), NULL, total_employees) AS original_total_employees,
  COLUMNS([
    'business_type', 'location_type', 'ownership_type', 'education_level', 'customer_segment',
    'payment_methods', 'business_registration']) AS 'original_\0'
FROM unique_applications JOIN forest_scores ON form = 'application' AND id = application_id
