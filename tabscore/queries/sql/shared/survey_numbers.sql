-- One row per survey and measure.
SELECT survey_id, qualified_status, field_name, value
FROM clean_surveys UNPIVOT INCLUDE NULLS (value FOR field_name IN (
    age, years_experience, years_location, weekday_hours, weekend_hours, total_inventory,
    monthly_purchases, daily_sales, monthly_revenue, total_employees))
