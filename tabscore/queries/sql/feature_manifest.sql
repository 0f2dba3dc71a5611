SELECT feature, feature_no, primitive, inputs, coalesce(mean, 0) AS center,
  if(primitive = 'scale', coalesce(std, 0), 1) AS spread,
  (SELECT count(*) FROM vocabularies WHERE vocabularies.field_name = feature) AS n_codes
FROM generated_list LEFT JOIN scalers ON field_name = feature
