SELECT order_id, order_status,
       IF(order_delivered_customer_date IS NULL, 'not_delivered', IF(late, 'late', 'on_time')) AS delivery_status,
       statuses_seen, first_landed_at, last_landed_at
FROM {order_outcomes}
JOIN (SELECT order_id, count(DISTINCT order_status)::INT AS statuses_seen, min(landed_at) AS first_landed_at,
             max(landed_at) AS last_landed_at
      FROM {read_orders} GROUP BY ALL) USING (order_id)
