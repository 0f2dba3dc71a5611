-- One row per distinct application and category.
SELECT application_id, received_at, field_name,
  coalesce(nullif(regexp_replace(given, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''),
    'missing') AS filled
FROM unique_applications UNPIVOT INCLUDE NULLS (given FOR field_name IN (
    business_type, location_type, ownership_type, education_level, customer_segment,
    payment_methods, business_registration))
