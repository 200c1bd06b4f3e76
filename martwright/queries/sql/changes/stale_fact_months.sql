WITH old AS (SELECT * FROM {fact_order_items@2023-07-01}), new AS (SELECT * FROM {fact_order_items})
SELECT order_month, count(*) FILTER (sign = 1) AS rows_to_add, count(*) FILTER (sign = -1) AS rows_to_remove,
       coalesce(sum(sign * item_total), 0)::DECIMAL(28, 2) AS revenue_change
FROM (SELECT *, 1 AS sign FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old)
      UNION ALL
      SELECT *, -1 FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new))
GROUP BY ALL
