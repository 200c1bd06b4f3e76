SELECT lines.* EXCLUDE (line_no, landed_at), run_number
FROM {lines_sellers} AS lines JOIN {refresh_runs} ON landed_at <= run_time
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY run_number, line_no) = 1
