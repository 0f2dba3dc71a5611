-- One row per file and header position, with the name before and after renaming.
SELECT file_id, column_no::INT AS column_no, header_name,
  coalesce((SELECT arg_max(new_name, alias_no) FROM column_aliases WHERE old_name = header_name),
    header_name) AS field_name
FROM (
  SELECT file_id, unnest(fields) AS header_name, generate_subscripts(fields, 1) AS column_no
  FROM split_lines WHERE line_no = 1)
