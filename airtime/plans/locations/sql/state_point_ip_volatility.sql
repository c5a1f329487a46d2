-- uses: place_volatility
SELECT * EXCLUDE (level, geo_city) FROM place_volatility WHERE level = 'state_point'
