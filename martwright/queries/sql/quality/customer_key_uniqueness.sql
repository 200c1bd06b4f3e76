SELECT * EXCLUDE (table_name) FROM {raw_key_uniqueness} WHERE table_name = 'raw_customers'
