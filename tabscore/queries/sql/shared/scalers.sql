-- Per measure, the mean and the population deviation after filling with that mean.
SELECT field_name, count(*) AS n_rows, count(value) AS n_present, avg(value) AS mean,
  CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_pop(coalesce(value, fill)) END AS std
FROM (SELECT *, avg(value) OVER (PARTITION BY field_name) AS fill FROM survey_numbers)
GROUP BY field_name
