WITH reloaded AS (
    SELECT *, 1 AS run_number FROM {reloaded_row_counts@2023-07-01}
    UNION ALL SELECT *, 2 FROM {reloaded_row_counts@2024-04-01}
    UNION ALL SELECT *, 3 FROM {reloaded_row_counts@2024-04-02}
), stamped AS (
    SELECT 'stg_order_items' AS table_name, list(run_number) AS stamps FROM {refresh_items_by_key}
    UNION ALL SELECT 'stg_order_payments', list(run_number) FROM {refresh_payments_by_key}
    UNION ALL SELECT 'stg_sellers', list(run_number) FROM {refresh_sellers_by_key}
    UNION ALL SELECT 'stg_order_reviews', list(run_number) FROM {refresh_reviews_by_timestamp}
), appended AS (
    SELECT table_name, run_number, run_time,
           coalesce(len([stamp FOR stamp IN stamps IF stamp = run_number]), 0) AS added
    FROM stamped, {refresh_runs}
)
SELECT table_name, run_number, run_time AS last_loaded_at,
       CASE WHEN added = 0 THEN 'no_change' WHEN run_number = 1 THEN 'full' ELSE 'incremental' END AS load_type,
       added AS rows_last_loaded,
       (sum(added) OVER (PARTITION BY table_name ORDER BY run_number))::BIGINT AS table_rows
FROM appended
UNION ALL
SELECT table_name, run_number, run_time, 'full', row_count, row_count
FROM reloaded JOIN {refresh_runs} USING (run_number)
