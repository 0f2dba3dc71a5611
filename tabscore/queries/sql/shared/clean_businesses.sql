SELECT business_id, days_open, daily_sales, monthly_sales, inventory_value,
  nullif(regexp_replace(
    COLUMNS(['district', 'date_of_birth', 'business_start_date', 'opening_time', 'closing_time',
      'customer_segments']),
    '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
FROM businesses
