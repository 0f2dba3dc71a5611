-- The saved forest's probability for every scorable form.
WITH RECURSIVE walk AS (
  SELECT form, id, unnest((SELECT list(DISTINCT tree_no) FROM saved_trees)) AS tree_no,
    1::BIGINT AS node_no
  FROM (SELECT DISTINCT form, id FROM form_features WHERE scorable)
  UNION ALL
  SELECT form, id, tree_no, 2 * node_no + (x > threshold)::INT
  FROM walk JOIN saved_trees USING (tree_no, node_no) JOIN form_features USING (form, id, feature)
  WHERE NOT is_leaf)
SELECT form, id, list_avg(list(n_positive / n_rows ORDER BY tree_no)) AS probability,
  (probability > 0.5)::INT AS prediction
FROM walk JOIN saved_trees USING (tree_no, node_no)
WHERE is_leaf
GROUP BY form, id
