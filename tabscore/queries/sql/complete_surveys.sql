SELECT *
FROM (SELECT * EXCLUDE (business_id, submitted_at, remarks) FROM clean_surveys)
WHERE COLUMNS(*) IS NOT NULL
