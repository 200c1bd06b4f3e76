SELECT *, 1::BIGINT AS run_number FROM {tidied_orders@2023-07-01}
UNION ALL
SELECT *, 2 FROM {tidied_orders@2024-04-01} WHERE order_purchase_timestamp > '2023-07-01'
UNION ALL
SELECT *, 3 FROM {tidied_orders@2024-04-02} WHERE order_purchase_timestamp > '2024-04-01'
