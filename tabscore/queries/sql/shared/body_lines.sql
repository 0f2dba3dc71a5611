-- The lines below the headers, with trimmed fields and the no-value tokens as null.
SELECT file_id, body.line_no, len(body.fields) > len(head.fields) AS rejected,
  list_transform(
    list_transform(body.fields,
      lambda field: regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')),
    lambda field: CASE WHEN field NOT IN
      ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
      THEN field END) AS texts
FROM split_lines body JOIN split_lines head USING (file_id)
WHERE body.line_no > 1 AND head.line_no = 1
