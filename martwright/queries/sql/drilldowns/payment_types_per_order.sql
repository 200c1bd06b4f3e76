SELECT order_id, string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_types_used
FROM {staged_order_payments} GROUP BY ALL
