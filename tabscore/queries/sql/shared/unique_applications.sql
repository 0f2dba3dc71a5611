SELECT DISTINCT * FROM applications
