WITH areas AS (
  SELECT model_name,
    (avg(mid_rank) FILTER (actual = 1) - (sum(actual) + 1) / 2) / nullif(sum(1 - actual), 0)
      AS roc_auc
  FROM (
    SELECT *, (rank() OVER (PARTITION BY model_name ORDER BY score)
    + count(*) OVER (PARTITION BY model_name ORDER BY score)) / 2 AS mid_rank
    FROM outcomes WHERE score IS NOT NULL AND prediction IN (0, 1))
  GROUP BY model_name
), results AS (
  SELECT model_name, metric, value
  FROM (SELECT * FROM model_figures LEFT JOIN areas USING (model_name))
  UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, precision, recall, f1, roc_auc))
)
SELECT *,
  CASE WHEN value IS NOT NULL THEN 1 + (
    SELECT count(*) FROM results other
    WHERE other.metric = results.metric AND other.value > results.value + 1e-9
  ) END::INT AS metric_rank
FROM results
