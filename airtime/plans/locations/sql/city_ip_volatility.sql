-- uses: place_volatility
SELECT * EXCLUDE (level, geo_state) FROM place_volatility WHERE level = 'city'
