SELECT * FROM {fact_order_items} WHERE order_month IN ('2023-05', '2023-06', '2023-07')
UNION ALL
SELECT * FROM {fact_order_items@2023-07-01} WHERE coalesce(order_month, '') NOT IN ('2023-05', '2023-06', '2023-07')
