SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts, count(order_id) AS total_orders,
       sum(revenue)::DECIMAL(28, 2) AS lifetime_value,
       {mean_in_cents(CASE WHEN order_id IS NOT NULL THEN revenue END)} AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM {person_orders} GROUP BY ALL
