-- All features of the saved list, sums included.
SELECT *, bool_and(x IS NOT NULL) OVER (PARTITION BY form, id) AS scorable
FROM (
  SELECT * FROM form_inputs
  UNION ALL
  SELECT a.form, a.id, sums.feature, a.x + b.x
  FROM saved_features sums
  JOIN form_inputs a ON sums.primitive = 'add' AND a.feature = sums.inputs[1]
  JOIN form_inputs b ON b.feature = sums.inputs[2] AND b.form = a.form AND b.id = a.id)
