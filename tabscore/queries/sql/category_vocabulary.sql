SELECT field_name, filled AS value, code, n_rows FROM vocabularies
