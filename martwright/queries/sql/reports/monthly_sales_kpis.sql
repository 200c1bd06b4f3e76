WITH monthly AS (
    SELECT date_trunc('month', order_date) AS first_day, count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_id) AS total_customers, sum(total_revenue)::DECIMAL(28, 2) AS revenue,
           {mean_in_cents(total_revenue)} AS avg_order_revenue
    FROM {mart_orders} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT strftime(this.first_day, '%Y-%m') AS order_month, this.* EXCLUDE (first_day),
       (this.revenue - month_ago.revenue)::DOUBLE / nullif(month_ago.revenue, 0)::DOUBLE AS month_growth,
       (this.revenue - year_ago.revenue)::DOUBLE / nullif(year_ago.revenue, 0)::DOUBLE AS year_growth
FROM monthly AS this
LEFT JOIN monthly AS month_ago ON month_ago.first_day = this.first_day - INTERVAL 1 MONTH
LEFT JOIN monthly AS year_ago ON year_ago.first_day = this.first_day - INTERVAL 1 YEAR
