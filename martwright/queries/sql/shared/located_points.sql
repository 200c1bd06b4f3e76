-- The staged points that have all three values, and whether each is possible.
SELECT geolocation_zip_code_prefix AS prefix, geolocation_lat AS lat, geolocation_lng AS lng,
       lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180 AND (lat <> 0 OR lng <> 0) AS valid
FROM {staged_geolocation} WHERE COLUMNS(*) IS NOT NULL
