-- One row per record and header position. Of columns with one name, the leftmost counts.
SELECT file_id, line_no, column_no, field_name, texts[column_no] AS text,
  CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(TRY_CAST(text AS DOUBLE)) THEN TRY_CAST(text AS DOUBLE) END AS number,
  column_no = min(column_no) OVER (PARTITION BY file_id, field_name) AS counts
FROM body_lines JOIN header_columns USING (file_id)
WHERE NOT rejected
