SELECT * FROM {staged_geolocation}
