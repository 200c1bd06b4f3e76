SELECT product_id, revenue,
       (sum(revenue) OVER (ORDER BY revenue DESC, product_id))::DECIMAL(28, 2) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT product_id, sum(price + freight_value)::DECIMAL(28, 2) AS revenue FROM {current_order_items} GROUP BY ALL)
WHERE product_id IS NOT NULL AND revenue > 0
