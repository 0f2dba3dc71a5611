SELECT id AS application_id, feature, x AS feature_value, contribution,
  (SELECT avg(log_odds) FROM logistic_scores WHERE form = 'survey') AS base_value
FROM logistic_contributions
WHERE form = 'application'
