SELECT file_id, response_ref,
    age, years_experience, years_location, weekday_hours, weekend_hours, total_inventory,
    monthly_purchases, daily_sales, monthly_revenue, total_employees,
    business_type, location_type, ownership_type, education_level, customer_segment,
    payment_methods, business_registration
FROM (
  PIVOT (SELECT * FROM upload_cells WHERE counts) ON field_name IN (
    'age', 'years_experience', 'years_location', 'weekday_hours', 'weekend_hours',
    'total_inventory', 'monthly_purchases', 'daily_sales', 'monthly_revenue', 'total_employees')
  USING max(number) GROUP BY file_id, line_no)
JOIN (
  PIVOT (SELECT * FROM upload_cells WHERE counts) ON field_name IN (
    'business_type', 'location_type', 'ownership_type', 'education_level', 'customer_segment',
    'payment_methods', 'business_registration', 'response_ref')
  USING max(text) GROUP BY file_id, line_no) USING (file_id, line_no)
