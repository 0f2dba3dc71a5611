SELECT field_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
  min(value) AS min_value, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
  quantile_cont(value, 0.75) AS q3, max(value) AS max_value
FROM (SELECT field_name FROM field_rules WHERE kind = 'measure' UNION SELECT 'qualified_status')
LEFT JOIN (
  SELECT field_name, value FROM survey_numbers
  UNION ALL SELECT 'qualified_status', qualified_status FROM clean_surveys) USING (field_name)
GROUP BY field_name
