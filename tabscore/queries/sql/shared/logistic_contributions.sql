-- Per scorable form and feature, its contribution against the scorable surveys.
SELECT form, id, feature, x, weight * (x - mean) AS contribution
FROM form_features
JOIN saved_weights ON term = feature
JOIN (
  SELECT feature, avg(x) AS mean FROM form_features
  WHERE scorable AND form = 'survey' GROUP BY feature) USING (feature)
WHERE scorable
