SELECT table_name, column_name, count(line_no) FILTER (cell IS NULL) AS missing_values,
       count(cell) FILTER (NOT readable) AS unreadable_values, count(*) FILTER (readable) AS readable_values,
       first(cell ORDER BY uses DESC, cell) FILTER (cell IS NOT NULL AND NOT readable) AS top_unreadable
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, column_name, cell) AS uses
      FROM {raw_cells} WHERE kind NOT IN ('text', 'id'))
GROUP BY ALL
