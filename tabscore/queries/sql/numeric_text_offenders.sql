SELECT field_name, text AS offending_text, count(*) AS n_records,
  count(DISTINCT file_id) AS n_files
FROM upload_answers
WHERE kind = 'measure' AND text IS NOT NULL AND number IS NULL
GROUP BY field_name, text
