SELECT field_name, coalesce(n_rows, 0) AS n_rows, coalesce(n_present, 0) AS n_present, mean, std
FROM field_rules LEFT JOIN scalers USING (field_name)
WHERE kind = 'measure'
