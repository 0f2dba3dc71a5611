WITH parsed AS (
  SELECT * EXCLUDE (date_of_birth, business_start_date, opening_time, closing_time),
    TRY_CAST(regexp_extract(COLUMNS('date'), '^\d{4}-\d\d-\d\d$') AS DATE),
    TRY_CAST(regexp_extract(COLUMNS('_time'), '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') AS TIME)
  FROM clean_businesses
)
SELECT business_id,
  (2025 - year(date_of_birth))::INT AS age,
  (DATE '2025-03-27' - business_start_date) / 365.25 AS business_operation_years,
  (hour(closing_time) - hour(opening_time)) * days_open AS total_business_hours,
  monthly_sales / nullif(inventory_value, 0) AS inventory_turnover,
  avg(if(customer_segments = 'retail', 1, 0)) OVER () AS customer_segment_retail,
  avg(if(customer_segments = 'service', 1, 0)) OVER () AS customer_segment_service,
  avg(if(customer_segments = 'wholesale', 1, 0)) OVER () AS customer_segment_wholesale,
  if(daily_sales > 100000, 1, 0) AS high_value_customer
FROM parsed
