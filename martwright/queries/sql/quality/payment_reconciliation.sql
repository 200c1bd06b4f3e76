SELECT order_id, coalesce(charged, 0)::DECIMAL(28, 2) AS billed, coalesce(received, 0)::DECIMAL(28, 2) AS paid,
       (paid - billed)::DECIMAL(28, 2) AS difference,
       CASE WHEN payments IS NULL THEN 'no_payment' WHEN items IS NULL THEN 'no_items'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM {current_orders}
LEFT JOIN (SELECT order_id, count(*) AS items, sum(price + freight_value) AS charged
           FROM {current_order_items} GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS payments, sum(payment_value) AS received
           FROM {current_order_payments} GROUP BY ALL) USING (order_id)
WHERE paid <> billed
