WITH labels AS (
  SELECT 'at_least_5000' AS rule, if(daily_sales >= 5000, 1, 0) AS label FROM clean_surveys
  UNION ALL SELECT 'at_least_100000', if(daily_sales >= 100000, 1, 0) FROM clean_surveys
  UNION ALL SELECT 'above_100000', if(daily_sales > 100000, 1, 0) FROM clean_surveys
)
SELECT rule, label, count(labels.label) AS n_rows,
  count(labels.label) / nullif((SELECT count(*) FROM surveys), 0) AS share
FROM (
  SELECT rule, unnest([0, 1]) AS label
  FROM (VALUES ('at_least_5000'), ('at_least_100000'), ('above_100000')) rules(rule))
LEFT JOIN labels USING (rule, label)
GROUP BY rule, label
