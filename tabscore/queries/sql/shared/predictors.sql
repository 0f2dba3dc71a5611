SELECT * FROM field_rules WHERE field_name NOT IN ('daily_sales', 'monthly_revenue')
