-- The saved logistic model's log-odds for every scorable form.
SELECT form, id,
  (SELECT weight FROM saved_weights WHERE term = 'intercept')
    + list_sum(list(weight * x ORDER BY feature)) AS log_odds
FROM form_features JOIN saved_weights ON term = feature
WHERE scorable
GROUP BY form, id
