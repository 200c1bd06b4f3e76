WITH earlier AS (SELECT * FROM {warehouse_census@2023-07-01}), later AS (SELECT * FROM {warehouse_census})
SELECT release_no, table_name, row_count, array_to_string(list_sort(names), ',') AS column_names,
       amount::DECIMAL(28, 2) AS amount
FROM (
    SELECT 1 AS release_no, * FROM earlier
    UNION ALL SELECT 2, * FROM earlier WHERE NOT table_name ^@ 'int_'
    UNION ALL SELECT 2, * FROM later WHERE table_name ^@ 'int_'
    UNION ALL SELECT 3, * FROM later
)
