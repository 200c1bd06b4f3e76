SELECT file_id, file_name, IF(row_count IS NULL, 'broken', 'ok') AS status, row_count, column_count, column_names
FROM inbox_files
LEFT JOIN (
    SELECT file_id, max(record_no) AS row_count, max(position)::INT AS column_count,
           string_agg(cell, '|' ORDER BY position) FILTER (record_no = 0) AS column_names
    FROM {inbox_values} GROUP BY file_id
) USING (file_id)
WHERE ends_with(file_name, '.csv')
