WITH binned AS (
  SELECT feature, qualified_status AS label,
    10 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1)
      // count(*) OVER (PARTITION BY feature) AS bin
  FROM generated_values
), cells AS (
  SELECT feature, count(*) AS n, sum(count(*)) OVER (PARTITION BY feature) AS n_all,
    sum(count(*)) OVER (PARTITION BY feature, bin) AS n_bin,
    sum(count(*)) OVER (PARTITION BY feature, label) AS n_label
  FROM binned GROUP BY feature, bin, label
), scores AS (
  SELECT feature, feature_no, primitive,
    coalesce(sum(n / n_all * ln(n * n_all / (n_bin * n_label))), 0) AS score
  FROM generated_list LEFT JOIN cells USING (feature) GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY round(score, 13) DESC, feature_no)::INT AS score_rank,
  score_rank <= 20 AS selected
FROM scores
