WITH points AS (
    SELECT seller_state, freight_value::DOUBLE AS fee, product_weight_g / 1000 AS kg, distance_km / 100 AS way
    FROM {item_routes} JOIN {current_products} USING (product_id)
    WHERE fee + kg + way IS NOT NULL
), tariffs AS (
    SELECT seller_state, count(*) AS item_rows,
           IF(min(kg) < max(kg) AND max(way) - min(way) > 1e-9 AND abs(corr(kg, way)) <= 0.999,
              1 - regr_r2(kg, way), NULL) AS independence,
           (regr_slope(fee, kg) - regr_slope(fee, way) * regr_slope(way, kg)) / independence AS per_kg,
           (regr_slope(fee, way) - regr_slope(fee, kg) * regr_slope(kg, way)) / independence AS per_100km,
           avg(fee) - per_kg * avg(kg) - per_100km * avg(way) AS base_fee
    FROM points GROUP BY seller_state HAVING count(*) >= 30
)
SELECT tariffs.seller_state, item_rows, base_fee, per_kg, per_100km,
       sqrt(avg(pow(fee - base_fee - per_kg * kg - per_100km * way, 2))) AS rmse
FROM tariffs JOIN points ON points.seller_state IS NOT DISTINCT FROM tariffs.seller_state
GROUP BY ALL
