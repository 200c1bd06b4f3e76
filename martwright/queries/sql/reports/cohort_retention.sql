SELECT strftime(first_date, '%Y-%m') AS cohort_month, date_diff('month', first_date, order_date)::INT AS months_later,
       count(DISTINCT customer_unique_id) AS active_persons,
       first(active_persons) OVER (PARTITION BY cohort_month ORDER BY months_later) AS cohort_size,
       active_persons / cohort_size AS retention
FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_unique_id) AS first_date
      FROM {person_orders} WHERE order_date IS NOT NULL)
GROUP BY cohort_month, months_later
