-- One row per survey and category.
SELECT survey_id, qualified_status, field_name, value, coalesce(value, 'missing') AS filled
FROM clean_surveys UNPIVOT INCLUDE NULLS (value FOR field_name IN (
    business_type, location_type, ownership_type, education_level, customer_segment,
    payment_methods, business_registration))
