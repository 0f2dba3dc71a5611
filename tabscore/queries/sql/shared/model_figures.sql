-- Accuracy and the figures of class 1 for each logged model.
SELECT model_name, count(*) AS n_samples, sum(prediction)::BIGINT AS n_predicted_qualified,
  avg((prediction = actual)::INT) AS accuracy,
  coalesce(avg(actual) FILTER (prediction = 1), 0) AS precision,
  coalesce(avg(prediction) FILTER (actual = 1), 0) AS recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
FROM outcomes
WHERE prediction IN (0, 1)
GROUP BY model_name
