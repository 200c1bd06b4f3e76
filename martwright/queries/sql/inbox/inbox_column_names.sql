SELECT file_id, position::INT AS position, cell AS written_name, lower({trim(cell)}) AS column_name
FROM {inbox_values} WHERE record_no = 0
