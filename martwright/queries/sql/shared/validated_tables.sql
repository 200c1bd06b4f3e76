-- The validated tables against their floors, with their control totals.
SELECT *, IF(row_count >= min_rows, 'PASS', 'WARN') AS status,
       IF(bool_and(row_count >= min_rows) OVER (), 'ALL PASSED', 'COMPLETED WITH WARNINGS') AS verdict
FROM (
    SELECT 'mart_orders' AS table_name, count(*) AS row_count, 90000::BIGINT AS min_rows,
           sum(total_revenue) AS amount FROM {mart_orders}
    UNION ALL SELECT 'fact_order_items', count(*), 100000, sum(item_total) FROM {fact_order_items}
    UNION ALL SELECT 'mart_customer', count(*), 90000, sum(lifetime_value) FROM {mart_customer}
    UNION ALL SELECT 'mart_delivery_reviews', count(*), 10000, NULL FROM {mart_delivery_reviews}
    UNION ALL SELECT 'mart_payments', count(*), 100000, sum(total_paid) FROM {mart_payments}
    UNION ALL SELECT 'mart_product', count(*), 30000, sum(total_revenue) FROM {mart_product}
    UNION ALL SELECT 'mart_seller', count(*), 3000, sum(total_gmv) FROM {mart_seller})
