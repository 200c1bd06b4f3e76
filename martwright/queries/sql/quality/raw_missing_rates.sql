SELECT table_name, null_pct FROM {raw_quality_report}
