SELECT * FROM {logged_state}
UNION ALL BY NAME
SELECT * FROM {next_load_cutoffs} ANTI JOIN load_log USING (table_name)
