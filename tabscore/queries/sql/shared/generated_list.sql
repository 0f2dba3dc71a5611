-- The fifty training features: the predictors, then sums of two of them.
SELECT row_number() OVER (ORDER BY field_no)::INT AS feature_no, field_name AS feature,
  CASE kind WHEN 'measure' THEN 'scale' ELSE 'encode' END AS primitive, [field_name] AS inputs
FROM predictors
UNION ALL
SELECT 15 + row_number() OVER (ORDER BY a.field_name, b.field_name)::INT AS feature_no,
  a.field_name || '_plus_' || b.field_name, 'add', [a.field_name, b.field_name]
FROM predictors a JOIN predictors b ON a.field_name < b.field_name
QUALIFY feature_no <= 50
