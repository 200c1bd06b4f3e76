-- Every account of a person, once per current order or once without any.
SELECT customer_unique_id, customer_id, customer_state, order_id, order_purchase_timestamp::DATE AS order_date,
       coalesce(revenue, 0) AS revenue
FROM {current_customers}
LEFT JOIN {current_orders} USING (customer_id)
LEFT JOIN (SELECT order_id, sum(price + freight_value) AS revenue FROM {current_order_items} GROUP BY ALL)
    USING (order_id)
WHERE customer_unique_id IS NOT NULL
