SELECT table_name, duplicate_keys, duplicate_status FROM {raw_quality_report}
