WITH headers AS (
    SELECT column_name, count(*) AS files, sum(row_count)::BIGINT AS records,
           CASE WHEN column_name IN ('customer_id', 'order_id', 'product_id', 'seller_id') THEN 'id'
                WHEN regexp_matches(column_name, 'date|timestamp') THEN 'time'
                WHEN column_name = 'payment_type' THEN 'text'
                WHEN regexp_matches(column_name, 'price|value|amount|payment') THEN 'number'
                ELSE 'text' END AS kind
    FROM (SELECT DISTINCT file_id, column_name FROM {inbox_column_names})
    JOIN {profile_csv_folder} USING (file_id)
    GROUP BY column_name
)
SELECT column_name, kind, files, records,
       CASE kind WHEN 'id' THEN count({id(cell)}) WHEN 'time' THEN count({time(cell)})
                 WHEN 'number' THEN count({money(cell)}) ELSE count({text(cell)}) END AS kept
FROM headers LEFT JOIN {inbox_cells} USING (column_name)
GROUP BY column_name, kind, files, records
