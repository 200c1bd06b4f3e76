SELECT (floor(distance_km / 250) * 250)::INT AS band_km, count(*) AS item_rows, avg(distance_km) AS avg_distance_km,
       avg(freight_value::DOUBLE) AS avg_freight, avg(delivery_days) AS avg_delivery_days
FROM {item_routes} GROUP BY ALL
