WITH scored AS (
  SELECT qualified_status AS actual, prediction, probability AS score
  FROM clean_surveys JOIN forest_scores ON form = 'survey' AND id = survey_id
)
SELECT 'random_forest' AS model_name, count(*) AS n_samples,
  (SELECT count(*) FROM surveys) - count(*) AS n_unscorable,
  coalesce(avg((prediction = actual)::INT), 0) AS accuracy,
  coalesce(avg(actual) FILTER (prediction = 1), 0) AS precision,
  coalesce(avg(prediction) FILTER (actual = 1), 0) AS recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
  (avg(mid_rank) FILTER (actual = 1) - (sum(actual) + 1) / 2) / nullif(sum(1 - actual), 0)
    AS roc_auc
FROM (
  SELECT *, (rank() OVER (ORDER BY score)
    + count(*) OVER (ORDER BY score)) / 2 AS mid_rank
  FROM scored)
