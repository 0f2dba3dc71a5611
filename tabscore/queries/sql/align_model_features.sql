SELECT id AS application_id, list(x ORDER BY feature_no) AS features, scorable
FROM form_features JOIN saved_features USING (feature)
WHERE form = 'application'
GROUP BY id, scorable
