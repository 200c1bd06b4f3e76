SELECT order_id, count(*) AS item_rows, sum(item_total)::DECIMAL(28, 2) AS revenue FROM {item_totals} GROUP BY ALL
