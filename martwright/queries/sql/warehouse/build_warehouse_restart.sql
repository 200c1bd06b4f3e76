WITH checks AS (
    SELECT *, table_name IN ('mart_payments', 'mart_product', 'mart_seller') AS unbuilt FROM {build_warehouse}
)
SELECT 1 AS attempt, table_name, IF(unbuilt, NULL, row_count) AS row_count, min_rows,
       IF(unbuilt, 'ERROR', status) AS status, 'FAILED' AS verdict
FROM checks
UNION ALL
SELECT 2, * EXCLUDE (unbuilt) FROM checks
