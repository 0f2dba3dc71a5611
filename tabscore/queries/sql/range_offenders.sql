SELECT survey_id, field_name, value, if(value < min_value, 'below', 'above') AS side
FROM survey_numbers JOIN field_rules USING (field_name)
WHERE value < min_value OR value > max_value
