-- The values of the records under the first column of each name.
SELECT file_id, file_name, record_no, column_name, cell
FROM {inbox_values}
JOIN (SELECT file_id, column_name, min(position) AS position FROM {inbox_column_names} GROUP BY ALL)
    USING (file_id, position)
JOIN inbox_files USING (file_id)
WHERE record_no > 0
