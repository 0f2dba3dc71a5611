SELECT * FROM business_rollups
