SELECT * FROM survey_routes
