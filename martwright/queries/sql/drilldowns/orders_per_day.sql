SELECT order_date, count(*) AS order_rows FROM {dated_orders} GROUP BY ALL
