SELECT file_id, column_no, header_name, count(text) AS n_values,
  CASE
    WHEN count(text) = 0 THEN NULL
    WHEN bool_and(regexp_full_match(text, '[+-]?\d{1,18}')) THEN 'bigint'
    WHEN count(number) = count(text) THEN 'double'
    ELSE 'string'
  END AS inferred_type
FROM header_columns LEFT JOIN upload_cells USING (file_id, column_no)
GROUP BY file_id, column_no, header_name
