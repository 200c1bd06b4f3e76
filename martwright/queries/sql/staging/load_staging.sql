SELECT counts.table_name, 'loaded' AS status, shapes.row_count AS raw_rows, counts.row_count AS staged_rows,
       shapes.column_count, coalesce(gaps.cells, 0)::BIGINT AS null_cells
FROM {staged_row_counts} AS counts
JOIN {raw_table_shapes} AS shapes ON shapes.table_name[5:] = counts.table_name[5:]
LEFT JOIN (SELECT table_name, sum(null_count) AS cells FROM {staged_column_nulls} GROUP BY 1) AS gaps
    ON gaps.table_name = counts.table_name
