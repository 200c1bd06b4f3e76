SELECT table_name, max(row_count) AS row_count, count(*)::INT AS column_count,
       string_agg(column_name, '|' ORDER BY place) AS column_names
FROM (SELECT table_name, column_name, place, count(line_no) AS row_count FROM {raw_cells} GROUP BY ALL)
GROUP BY ALL
