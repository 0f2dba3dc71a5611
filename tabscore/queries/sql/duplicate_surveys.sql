SELECT * FROM survey_copies
