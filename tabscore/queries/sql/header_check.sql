SELECT * FROM required_columns
