SELECT grouping(order_year, product_category_name, delivery_status)::INT AS rollup_level,
       order_year, product_category_name, delivery_status, count(*) AS item_rows,
       count(DISTINCT order_id) AS total_orders, sum(item_total)::DECIMAL(28, 2) AS revenue
FROM {fact_order_items}
GROUP BY CUBE (order_year, product_category_name, delivery_status) HAVING count(*) > 0
