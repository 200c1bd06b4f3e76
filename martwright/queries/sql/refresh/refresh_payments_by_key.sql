SELECT lines.* EXCLUDE (line_no, landed_at), run_number
FROM {lines_order_payments} AS lines JOIN {refresh_runs} ON landed_at <= run_time
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY run_number, line_no) = 1
