WITH measures AS (
    SELECT table_name, min(column_name) FILTER (place = 0) AS key_column,
           count(line_no) FILTER (place = 0) AS total_rows, count(DISTINCT place)::INT AS total_columns,
           count(line_no) FILTER (place = 0 AND cell IS NULL) AS null_keys,
           total_rows - count(DISTINCT compared) FILTER (place = 0) - sign(null_keys) AS duplicate_keys,
           {mean_in_cents(CASE WHEN cell IS NOT NULL THEN 0 WHEN line_no IS NOT NULL THEN 100 END)}::DECIMAL(5, 2)
               AS null_pct
    FROM {raw_cells} GROUP BY table_name
)
SELECT *, IF(null_keys > 0, 'FAIL', 'PASS') AS null_key_status,
       IF(duplicate_keys > 0, 'WARN', 'PASS') AS duplicate_status,
       CASE WHEN sum(null_keys) OVER () > 0 THEN 'FAILED'
            WHEN sum(duplicate_keys) OVER () > 0 THEN 'PASSED WITH WARNINGS'
            ELSE 'ALL CHECKS PASSED' END AS verdict
FROM measures
