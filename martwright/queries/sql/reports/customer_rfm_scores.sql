SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_unique_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
           count(*) AS frequency, sum(revenue)::DECIMAL(28, 2) AS monetary
    FROM {person_orders} WHERE order_date IS NOT NULL GROUP BY customer_unique_id)
