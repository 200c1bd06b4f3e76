SELECT customer_id, customer_unique_id, min(customer_city) AS customer_city, min(customer_state) AS customer_state,
       round(avg(lat), 5) AS lat, round(avg(lng), 5) AS lng,
       count(DISTINCT order_id) AS total_orders, sum(item_total)::DECIMAL(28, 2) AS lifetime_value,
       {mean_in_cents(item_total)} AS avg_order_value, count(*) FILTER (delivery_status = 'late') AS late_deliveries
FROM {int_customers_geo}
LEFT JOIN {int_orders_enriched} USING (customer_id)
LEFT JOIN {int_order_items_enriched} USING (order_id)
GROUP BY customer_id, customer_unique_id
