WITH points AS (SELECT * FROM {staged_geolocation})
SELECT *,
       (SELECT avg(geolocation_lat) FROM points WHERE geolocation_zip_code_prefix = customer_zip_code_prefix) AS lat,
       (SELECT avg(geolocation_lng) FROM points WHERE geolocation_zip_code_prefix = customer_zip_code_prefix) AS lng
FROM (SELECT DISTINCT * FROM {staged_customers})
