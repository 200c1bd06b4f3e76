SELECT seller_id, seller_city, seller_state, order_year, order_month, count(DISTINCT order_id) AS total_orders,
       sum(item_total)::DECIMAL(28, 2) AS total_gmv, {mean_in_cents(price)} AS avg_item_price,
       (10 * {mean_in_cents(actual_delivery_days * 0.1)})::DECIMAL(10, 1) AS avg_delivery_days,
       count(*) FILTER (delivery_status = 'late') AS late_orders
FROM {int_order_items_enriched} LEFT JOIN {dated_orders} USING (order_id)
GROUP BY ALL
