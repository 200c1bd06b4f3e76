WITH grades AS (SELECT * FROM {raw_quality_report})
SELECT table_name, 'missing_keys' AS issue, 'FAIL' AS severity, null_keys AS row_count, verdict
FROM grades WHERE null_keys > 0
UNION ALL
SELECT table_name, 'repeated_keys', 'WARN', duplicate_keys, verdict FROM grades WHERE duplicate_keys > 0
