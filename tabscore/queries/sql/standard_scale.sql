PIVOT (
  SELECT survey_id, field_name,
    CASE WHEN min(value) OVER measure = max(value) OVER measure THEN value - value
      ELSE (value - avg(value) OVER measure) / stddev_pop(value) OVER measure END AS scaled
  FROM survey_numbers
  WINDOW measure AS (PARTITION BY field_name)
) ON field_name IN (
    'age', 'years_experience', 'years_location', 'weekday_hours', 'weekend_hours',
    'total_inventory', 'monthly_purchases', 'daily_sales', 'monthly_revenue', 'total_employees')
USING max(scaled)
