SELECT table_name, column_name, count(*) FILTER (is_null) AS null_count,
       (10 * {mean_in_cents(10 * is_null::INT)})::DECIMAL(4, 1) AS null_pct
FROM {staged_cells}
GROUP BY ALL HAVING null_count > 0
