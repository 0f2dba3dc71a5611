SELECT survey_id,
    age, years_experience, years_location, weekday_hours, weekend_hours, total_inventory,
    monthly_purchases, daily_sales, monthly_revenue, total_employees,
  COLUMNS([
    'business_type', 'location_type', 'ownership_type', 'education_level', 'customer_segment',
    'payment_methods', 'business_registration'])::INT,
  qualified_status
FROM (
  PIVOT (SELECT * FROM prepared_surveys) ON field_name IN (
    'age', 'years_experience', 'years_location', 'weekday_hours', 'weekend_hours',
    'total_inventory', 'monthly_purchases', 'daily_sales', 'monthly_revenue', 'total_employees',
    'business_type', 'location_type', 'ownership_type', 'education_level', 'customer_segment',
    'payment_methods', 'business_registration')
  USING max(x))
