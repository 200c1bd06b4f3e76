SELECT product_category_name, order_month, product_id, total_revenue,
       (rank() OVER (shelf ORDER BY total_revenue DESC))::INT AS category_rank,
       total_revenue::DOUBLE / (sum(total_revenue) OVER shelf)::DOUBLE AS revenue_share
FROM {mart_product}
WHERE product_id IS NOT NULL AND order_month IS NOT NULL AND total_revenue > 0
WINDOW shelf AS (PARTITION BY product_category_name, order_month)
QUALIFY category_rank <= 3
