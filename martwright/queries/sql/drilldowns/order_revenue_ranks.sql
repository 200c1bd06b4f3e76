SELECT *, rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank FROM {store_order_revenues}
