SELECT table_name, null_keys, null_key_status FROM {raw_quality_report}
