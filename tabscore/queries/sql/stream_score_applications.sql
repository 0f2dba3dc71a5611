SELECT application_id, business_id, received_at,
  if(id IS NULL, 'quarantined', 'scored') AS status, probability, prediction
FROM unique_applications LEFT JOIN forest_scores ON form = 'application' AND id = application_id
