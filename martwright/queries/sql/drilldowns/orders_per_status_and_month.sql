SELECT order_status, order_year, order_month, count(*) AS order_rows FROM {dated_orders} GROUP BY ALL
