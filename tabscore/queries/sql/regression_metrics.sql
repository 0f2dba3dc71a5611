SELECT model_name, count(*) AS n_samples, avg(abs(estimate - daily_sales)) AS mae,
  avg(pow(estimate - daily_sales, 2)) AS mse, sqrt(mse) AS rmse,
  CASE WHEN min(daily_sales) < max(daily_sales) THEN 1 - mse / var_pop(daily_sales) END AS r2
FROM outcomes
WHERE estimate IS NOT NULL AND daily_sales IS NOT NULL
GROUP BY model_name
