WITH nodes AS (
  SELECT *, 2 * n_positive * (n_rows - n_positive) / n_rows AS impurity FROM saved_trees
), gains AS (
  SELECT node.tree_no, node.feature, node.impurity - sum(child.impurity) AS gain
  FROM nodes node JOIN nodes child
    ON child.tree_no = node.tree_no AND child.node_no // 2 = node.node_no
  GROUP BY node.tree_no, node.node_no, node.feature, node.impurity
), shares AS (
  SELECT *, sum(gain) OVER (PARTITION BY tree_no) AS tree_gain FROM gains QUALIFY tree_gain > 1e-12
), importances AS (
  SELECT feature, feature_no,
    coalesce(sum(gain / tree_gain) / (SELECT count(DISTINCT tree_no) FROM shares), 0) AS importance
  FROM saved_features LEFT JOIN shares USING (feature) GROUP BY feature, feature_no
)
SELECT feature, importance,
  row_number() OVER (ORDER BY importance DESC, feature_no)::INT AS importance_rank,
  importance_rank <= 10 AS in_top_ten
FROM importances
