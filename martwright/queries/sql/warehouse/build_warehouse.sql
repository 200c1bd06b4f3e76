SELECT * EXCLUDE (amount) FROM {validated_tables}
