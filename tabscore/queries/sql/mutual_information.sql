WITH binned AS (
  SELECT field_name, qualified_status AS label,
    CASE WHEN value IS NOT NULL THEN
      10 * (rank() OVER (PARTITION BY field_name ORDER BY value NULLS LAST) - 1)
        // count(value) OVER (PARTITION BY field_name) END::VARCHAR AS bin
  FROM survey_numbers
  UNION ALL
  SELECT field_name, qualified_status, filled FROM survey_texts
), cells AS (
  SELECT field_name, coalesce(bin, '') AS bin, count(*) AS n,
    sum(count(*)) OVER (PARTITION BY field_name) AS n_all,
    sum(count(*)) OVER (PARTITION BY field_name, bin) AS n_bin,
    sum(count(*)) OVER (PARTITION BY field_name, label) AS n_label
  FROM binned GROUP BY field_name, bin, label
), scores AS (
  SELECT field_name, count(DISTINCT bin)::INT AS n_bins,
    coalesce(sum(n / n_all * ln(n * n_all / (n_bin * n_label))), 0) AS score
  FROM field_rules LEFT JOIN cells USING (field_name) GROUP BY field_name
)
SELECT *, row_number() OVER (ORDER BY round(score, 13) DESC, field_name)::INT AS score_rank
FROM scores
