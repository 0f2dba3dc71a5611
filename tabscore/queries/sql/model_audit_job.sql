WITH scored AS (
  SELECT qualified_status AS actual, (log_odds > 0)::INT AS prediction, log_odds AS score
  FROM clean_surveys JOIN logistic_scores ON form = 'survey' AND id = survey_id
), classes AS (
  SELECT avg((actual = class)::INT) AS share,
    coalesce(avg((actual = class)::INT) FILTER (prediction = class), 0) AS precision,
    coalesce(avg((prediction = class)::INT) FILTER (actual = class), 0) AS recall,
    coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
  FROM (SELECT *, unnest([0, 1]) AS class FROM scored) GROUP BY class
)
SELECT 'metric' AS section, 'accuracy' AS name,
  coalesce(avg((prediction = actual)::INT), 0) AS value
FROM scored
UNION ALL SELECT 'metric', 'precision', coalesce(sum(share * precision), 0) FROM classes
UNION ALL SELECT 'metric', 'recall', coalesce(sum(share * recall), 0) FROM classes
UNION ALL SELECT 'metric', 'f1', coalesce(sum(share * f1), 0) FROM classes
UNION ALL
SELECT 'metric', 'roc_auc',
  (avg(mid_rank) FILTER (actual = 1) - (sum(actual) + 1) / 2) / nullif(sum(1 - actual), 0)
FROM (
  SELECT *, (rank() OVER (ORDER BY score)
    + count(*) OVER (ORDER BY score)) / 2 AS mid_rank
  FROM scored)
UNION ALL
SELECT 'contribution', feature, avg(abs(contribution)) FILTER (form = 'survey')
FROM saved_features LEFT JOIN logistic_contributions USING (feature)
GROUP BY feature
