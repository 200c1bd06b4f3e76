WITH homes AS (
    SELECT prefix, lat, lng, count(*) AS accounts
    FROM {current_customers} JOIN {zip_centres} ON prefix = customer_zip_code_prefix GROUP BY ALL
), shops AS (
    SELECT prefix, lat, lng, count(*) AS sellers
    FROM {current_sellers} JOIN {zip_centres} ON prefix = seller_zip_code_prefix GROUP BY ALL
), pairs AS (
    SELECT homes.prefix AS home, accounts, shops.prefix AS shop, sellers, round({kilometres(homes, shops)}, 3) AS km
    FROM homes LEFT JOIN shops ON true
)
SELECT home AS customer_zip_code_prefix, accounts, first(shop ORDER BY km, shop) AS seller_zip_code_prefix,
       min(km) AS distance_km, coalesce(sum(sellers) FILTER (km <= 100), 0)::BIGINT AS sellers_within_100km
FROM pairs GROUP BY ALL
