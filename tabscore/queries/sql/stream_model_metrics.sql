SELECT model_name, scored_at::DATE AS scored_day,
  count(*) FILTER (prediction = 1 AND actual = 1) AS tp,
  count(*) FILTER (prediction = 1 AND actual = 0) AS fp,
  count(*) FILTER (prediction = 0 AND actual = 1) AS fn,
  count(*) FILTER (prediction = 0 AND actual = 0) AS tn,
  (tp + tn) / count(*) AS accuracy, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM outcomes
WHERE prediction IN (0, 1)
GROUP BY model_name, scored_day
