SELECT seller_id, order_purchase_timestamp::DATE AS order_date, count(*) AS units,
       coalesce(sum(price + freight_value), 0)::DECIMAL(28, 2) AS revenue
FROM {current_order_items} LEFT JOIN {current_orders} USING (order_id)
GROUP BY ALL
