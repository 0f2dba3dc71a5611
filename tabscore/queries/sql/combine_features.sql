SELECT survey_id, coalesce(s.business_id, b.business_id) AS business_id,
    age, years_experience, years_location, weekday_hours, weekend_hours, total_inventory,
    monthly_purchases, daily_sales, monthly_revenue, total_employees,
  days_open, monthly_sales, inventory_value,
  CASE WHEN survey_id IS NULL THEN 'business' WHEN b.business_id IS NULL THEN 'survey'
    ELSE 'both' END AS origin
FROM clean_surveys s
FULL JOIN (SELECT * EXCLUDE (daily_sales) FROM businesses) b ON s.business_id = b.business_id
