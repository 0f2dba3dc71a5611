-- The saved list's scaled and encoded features of every survey and distinct application.
SELECT form, id, feature, coalesce((value - center) / spread, 0) AS x
FROM (
  SELECT 'survey' AS form, survey_id AS id, field_name, value FROM survey_numbers
  UNION ALL SELECT 'application', application_id, field_name, value FROM application_numbers)
JOIN saved_features ON primitive = 'scale' AND feature = field_name
UNION ALL
SELECT form, id, feature, list_position(vocabulary, filled) - 1
FROM (
  SELECT 'survey' AS form, survey_id AS id, field_name, filled FROM survey_texts
  UNION ALL SELECT 'application', application_id, field_name, filled FROM application_texts)
JOIN saved_features ON primitive = 'encode' AND feature = field_name
