SELECT landed_date, count(*) AS total_rows, count(*) FILTER (no_key) AS null_keys,
       count(*) FILTER (unreadable) AS unreadable_amounts,
       ((20000 * sum(gaps) + 7 * total_rows) // (14 * total_rows) / 100)::DECIMAL(5, 2) AS null_pct,
       IF(null_keys > 0, 'FAIL', 'PASS') AS status
FROM (SELECT line_no, landed_at::DATE AS landed_date FROM raw_order_items)
JOIN (SELECT line_no, bool_or(place = 0 AND cell IS NULL) AS no_key,
             bool_or(kind = 'money' AND cell IS NOT NULL AND NOT readable) AS unreadable,
             count(DISTINCT place) FILTER (cell IS NULL) AS gaps
      FROM {raw_cells} WHERE table_name = 'raw_order_items' GROUP BY ALL) USING (line_no)
GROUP BY landed_date
