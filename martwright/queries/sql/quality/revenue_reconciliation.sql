SELECT *, orders_revenue = ALL (SELECT unnest([fact_revenue, product_revenue, seller_revenue])) AS agrees
FROM (
    SELECT order_month, coalesce(sum(COLUMNS('_revenue$')), 0)::DECIMAL(28, 2)
    FROM (
        SELECT strftime(order_date, '%Y-%m') AS order_month, total_revenue AS orders_revenue FROM {mart_orders}
        UNION ALL BY NAME SELECT order_month, item_total AS fact_revenue FROM {fact_order_items}
        UNION ALL BY NAME SELECT order_month, total_revenue AS product_revenue FROM {mart_product}
        UNION ALL BY NAME SELECT order_month, total_gmv AS seller_revenue FROM {mart_seller})
    GROUP BY order_month)
