WITH rises AS (
  SELECT model_name, score AS threshold, sum(actual) AS up, sum(1 - actual) AS across
  FROM outcomes WHERE score IS NOT NULL GROUP BY model_name, score
  UNION
  SELECT model_name, NULL, 0, 0 FROM outcomes WHERE score IS NOT NULL
)
SELECT model_name, row_number() OVER curve - 1 AS point_no, threshold,
  (sum(up) OVER curve)::BIGINT AS tp, (sum(across) OVER curve)::BIGINT AS fp,
  tp / nullif(sum(up) OVER model, 0) AS tpr, fp / nullif(sum(across) OVER model, 0) AS fpr,
  point_no <= 1 OR [up, across] IS DISTINCT FROM lead([up, across]) OVER curve AS kept
FROM rises
WINDOW model AS (PARTITION BY model_name),
  curve AS (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST)
