SELECT table_name, count(line_no) AS total_rows, count(DISTINCT compared) AS distinct_keys,
       count(*) FILTER (sharing > 1) AS duplicate_rows
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, compared) AS sharing FROM {raw_cells} WHERE place = 0)
GROUP BY ALL
