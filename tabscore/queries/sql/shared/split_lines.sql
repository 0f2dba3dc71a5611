-- The headers and the non-blank lines of the uploads, as lists of unquoted fields.
SELECT file_id, line_no,
  list_transform(
    regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: CASE WHEN regexp_full_match(field, '"(?:[^"]|"")*"')
      THEN replace(field[2:-2], '""', '"') ELSE field END) AS fields
FROM survey_lines
WHERE line_no = 1 OR regexp_matches(line_text, '[^\s\v\x85\pZ]')
