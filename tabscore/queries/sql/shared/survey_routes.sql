SELECT survey_id, CASE WHEN bool_or(fails) THEN 'quarantine' ELSE 'accepted' END AS destination,
  coalesce(list(field_name ORDER BY field_no) FILTER (fails), []) AS failed_fields
FROM survey_checks
GROUP BY survey_id
