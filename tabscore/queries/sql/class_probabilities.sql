SELECT id AS application_id, unnest([0, 1]) AS class_label,
  round(unnest([1 - chance, chance]), 9) AS probability,
  unnest([log_odds <= 0, log_odds > 0]) AS is_predicted
FROM (SELECT *, 1 / (1 + exp(least(-log_odds, 700))) AS chance FROM logistic_scores)
WHERE form = 'application'
