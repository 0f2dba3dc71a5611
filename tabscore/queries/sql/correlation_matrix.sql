WITH measures AS (SELECT field_name FROM field_rules WHERE kind = 'measure'),
pairs AS (
  SELECT a.field_name AS field_a, b.field_name AS field_b, a.value AS x, b.value AS y
  FROM survey_numbers a JOIN survey_numbers b USING (survey_id)
  WHERE a.value IS NOT NULL AND b.value IS NOT NULL
)
SELECT field_a, field_b, count(x) AS n_pairs,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (
  SELECT field_name AS field_a, unnest((SELECT list(field_name) FROM measures)) AS field_b
  FROM measures)
LEFT JOIN pairs USING (field_a, field_b)
GROUP BY field_a, field_b
