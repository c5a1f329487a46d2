-- uses: place_volatility
SELECT * EXCLUDE (level, geo_city, geo_latitude, geo_longitude, shade)
FROM place_volatility WHERE level = 'state'
