SELECT lines.* EXCLUDE (line_no, landed_at), attempt
FROM {lines_order_payments} AS lines
JOIN (VALUES (1, '2023-07-01'), (2, '2023-10-01'), (3, '2024-04-01')) AS attempts(attempt, started)
    ON landed_at <= started::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY attempt, line_no) = 1
