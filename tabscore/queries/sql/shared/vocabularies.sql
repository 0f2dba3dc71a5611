SELECT field_name, filled,
  (row_number() OVER (PARTITION BY field_name ORDER BY filled) - 1)::INT AS code,
  count(*) AS n_rows
FROM survey_texts
GROUP BY field_name, filled
