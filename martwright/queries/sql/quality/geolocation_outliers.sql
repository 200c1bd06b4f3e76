SELECT prefix AS geolocation_zip_code_prefix, point.lat AS geolocation_lat, point.lng AS geolocation_lng,
       IF(valid, 'far', 'invalid') AS reason, IF(valid, {kilometres(point, middle)}, NULL) AS distance_km
FROM {located_points} AS point
LEFT JOIN (SELECT prefix, median(lat) AS lat, median(lng) AS lng FROM {located_points} WHERE valid GROUP BY ALL)
    AS middle USING (prefix)
WHERE NOT valid OR distance_km > 50
