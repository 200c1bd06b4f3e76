-- The last write of each table in the log.
SELECT table_name, last_loaded_at, rows_last_loaded, load_type, run_number
FROM load_log QUALIFY write_no = max(write_no) OVER (PARTITION BY table_name)
