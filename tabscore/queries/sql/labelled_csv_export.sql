SELECT * FROM clean_surveys
