SELECT prefix, avg(lat) AS lat, avg(lng) AS lng FROM {located_points} WHERE valid GROUP BY ALL
