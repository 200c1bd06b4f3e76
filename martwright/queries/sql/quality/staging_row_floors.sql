SELECT table_name, row_count, coalesce(rows_last_loaded, 0) AS min_rows,
       IF(row_count >= min_rows, 'PASS', 'WARN') AS status
FROM {staged_row_counts} LEFT JOIN {logged_state} USING (table_name)
