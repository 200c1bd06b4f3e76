WITH mart AS (
    SELECT * FROM {mart_orders}
), calendar AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM mart
), daily AS (
    SELECT order_date, count(total_revenue) AS order_rows, coalesce(sum(total_revenue), 0)::DECIMAL(28, 2) AS revenue
    FROM calendar LEFT JOIN mart USING (order_date)
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (ORDER BY order_date ROWS 6 PRECEDING))::DECIMAL(28, 2) AS revenue_7d,
       (sum(revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date))::DECIMAL(28, 2) AS revenue_ytd
FROM daily
