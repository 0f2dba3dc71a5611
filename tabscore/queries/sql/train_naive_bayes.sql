WITH training AS (SELECT * FROM prepared_surveys SEMI JOIN predictors USING (field_name)),
normals AS (
  SELECT qualified_status AS label, field_name, count(*) AS size, avg(x) AS mean,
    nullif(var_pop(x) + 1e-9 * (
      SELECT max(variance) FROM (SELECT var_pop(x) AS variance FROM training GROUP BY field_name)
    ), 0) AS variance
  FROM training GROUP BY label, field_name
), likelihoods AS (
  SELECT application_id, label,
    ln(max(size)) + sum(-ln(2 * pi() * variance) / 2 - pow(x - mean, 2) / (2 * variance)) AS joint
  FROM prepared_applications JOIN normals USING (field_name)
  GROUP BY application_id, label
  HAVING count(x) = count(*)
)
SELECT application_id, max(joint) FILTER (label = 1) - max(joint) FILTER (label = 0) AS log_odds,
  (log_odds > 0)::INT AS prediction
FROM unique_applications LEFT JOIN likelihoods USING (application_id)
GROUP BY application_id
