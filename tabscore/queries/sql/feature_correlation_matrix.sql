WITH pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, corr(a.x, b.x) AS correlation
  FROM generated_values a JOIN generated_values b USING (survey_id)
  GROUP BY a.feature, b.feature
  HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT *
FROM (
  SELECT feature AS feature_a, unnest((SELECT list(feature) FROM generated_list)) AS feature_b
  FROM generated_list)
LEFT JOIN pairs USING (feature_a, feature_b)
