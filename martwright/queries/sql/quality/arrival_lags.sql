SELECT table_name, len(lags) AS lines, lags[(50 * lines + 99) // 100] AS p50_days,
       lags[(90 * lines + 99) // 100] AS p90_days, lags[(99 * lines + 99) // 100] AS p99_days, lags[-1] AS max_days
FROM (
    SELECT table_name, list_sort(list((arrivals.landed_at::DATE - order_purchase_timestamp::DATE)::INT)) AS lags
    FROM (SELECT 'raw_orders' AS table_name, order_id, landed_at FROM {read_orders}
          UNION ALL SELECT 'raw_order_items', order_id, landed_at FROM {read_order_items}
          UNION ALL SELECT 'raw_order_payments', order_id, landed_at FROM {read_order_payments}
          UNION ALL SELECT 'raw_order_reviews', order_id, landed_at FROM {read_order_reviews}) AS arrivals
    JOIN {current_orders} USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL)
