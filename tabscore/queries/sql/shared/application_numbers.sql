-- One row per distinct application and measure.
SELECT application_id, field_name, if(isnan(given), NULL, given) AS value
FROM unique_applications UNPIVOT INCLUDE NULLS (given FOR field_name IN (
    age, years_experience, years_location, weekday_hours, weekend_hours, total_inventory,
    monthly_purchases, daily_sales, monthly_revenue, total_employees))
