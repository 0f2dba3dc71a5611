SELECT feature, filled AS value, count(*) AS n_applications, min(received_at) AS first_received_at
FROM application_texts JOIN saved_features ON primitive = 'encode' AND feature = field_name
WHERE NOT list_contains(vocabulary, filled)
GROUP BY feature, filled
