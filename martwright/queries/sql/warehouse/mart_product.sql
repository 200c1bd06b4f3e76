SELECT *, rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
FROM (
    SELECT product_id, product_category_name, order_year, order_month, count(DISTINCT order_id) AS total_orders,
           sum(item_total)::DECIMAL(28, 2) AS total_revenue, {mean_in_cents(price)} AS avg_price
    FROM {int_order_items_enriched} LEFT JOIN {dated_orders} USING (order_id)
    GROUP BY ALL)
