SELECT order_id, coalesce(paid, 0)::DECIMAL(28, 2) AS paid
FROM {staged_orders} LEFT JOIN {paid_per_order} USING (order_id)
