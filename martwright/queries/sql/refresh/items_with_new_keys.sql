SELECT lines.* EXCLUDE (landed_at)
FROM {lines_order_items} AS lines
ANTI JOIN {lines_order_items@2023-07-01} AS seen
    ON lines.order_id IS NOT DISTINCT FROM seen.order_id
   AND lines.order_item_id IS NOT DISTINCT FROM seen.order_item_id
