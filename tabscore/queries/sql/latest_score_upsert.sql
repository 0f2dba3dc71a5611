SELECT business_id, application_id, submitted_at, probability, prediction
FROM unique_applications JOIN forest_scores ON form = 'application' AND id = application_id
WHERE business_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY business_id ORDER BY submitted_at DESC NULLS LAST, application_id DESC) = 1
