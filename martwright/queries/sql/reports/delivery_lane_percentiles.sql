SELECT seller_state, customer_state, len(times) AS shipments, times[(50 * shipments + 99) // 100] AS p50_days,
       times[(90 * shipments + 99) // 100] AS p90_days, times[(99 * shipments + 99) // 100] AS p99_days,
       late_shipments
FROM (
    SELECT seller_state, customer_state, list(delivery_days ORDER BY delivery_days) AS times,
           count(*) FILTER (late) AS late_shipments
    FROM (SELECT DISTINCT order_id, seller_id FROM {current_order_items})
    JOIN {current_sellers} USING (seller_id)
    JOIN {order_outcomes} USING (order_id)
    JOIN {current_customers} USING (customer_id)
    WHERE delivery_days IS NOT NULL
    GROUP BY ALL)
