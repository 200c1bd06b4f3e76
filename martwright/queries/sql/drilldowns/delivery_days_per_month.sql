SELECT order_month, avg(actual_delivery_days) AS avg_days,
       avg(actual_delivery_days) FILTER (delivery_status = 'late') AS avg_days_when_late
FROM {dated_orders} GROUP BY ALL
