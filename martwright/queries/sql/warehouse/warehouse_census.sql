SELECT 'int_customers_geo' AS table_name, count(*) AS row_count, NULL AS amount, count(DISTINCT customer_id) AS accounts,
       (SELECT list(column_name) FROM (DESCRIBE FROM {int_customers_geo})) AS names
FROM {int_customers_geo}
UNION ALL
SELECT 'int_orders_enriched', count(*), NULL, count(DISTINCT customer_id),
       (SELECT list(column_name) FROM (DESCRIBE FROM {int_orders_enriched}))
FROM {int_orders_enriched}
UNION ALL
SELECT 'int_order_items_enriched', count(*), sum(item_total), NULL,
       (SELECT list(column_name) FROM (DESCRIBE FROM {int_order_items_enriched}))
FROM {int_order_items_enriched}
UNION ALL
SELECT 'int_payments_reviews', count(*), sum(total_paid), count(DISTINCT customer_id),
       (SELECT list(column_name) FROM (DESCRIBE FROM {int_payments_reviews}))
FROM {int_payments_reviews}
UNION ALL
SELECT 'fact_order_items', count(*), sum(item_total), count(DISTINCT customer_id),
       (SELECT list(column_name) FROM (DESCRIBE FROM {fact_order_items}))
FROM {fact_order_items}
UNION ALL
SELECT 'mart_orders', count(*), sum(total_revenue), count(DISTINCT customer_id),
       (SELECT list(column_name) FROM (DESCRIBE FROM {mart_orders}))
FROM {mart_orders}
UNION ALL
SELECT 'mart_customer', count(*), sum(lifetime_value), count(DISTINCT customer_id),
       (SELECT list(column_name) FROM (DESCRIBE FROM {mart_customer}))
FROM {mart_customer}
UNION ALL
SELECT 'mart_delivery_reviews', count(*), NULL, count(DISTINCT customer_id),
       (SELECT list(column_name) FROM (DESCRIBE FROM {mart_delivery_reviews}))
FROM {mart_delivery_reviews}
UNION ALL
SELECT 'mart_payments', count(*), sum(total_paid), count(DISTINCT customer_id),
       (SELECT list(column_name) FROM (DESCRIBE FROM {mart_payments}))
FROM {mart_payments}
UNION ALL
SELECT 'mart_product', count(*), sum(total_revenue), NULL,
       (SELECT list(column_name) FROM (DESCRIBE FROM {mart_product}))
FROM {mart_product}
UNION ALL
SELECT 'mart_seller', count(*), sum(total_gmv), NULL,
       (SELECT list(column_name) FROM (DESCRIBE FROM {mart_seller}))
FROM {mart_seller}
