SELECT order_id, customer_id, order_date, coalesce(revenue, 0)::DECIMAL(28, 2) AS total_revenue, order_status
FROM {dated_orders} LEFT JOIN {store_order_revenues} USING (order_id)
