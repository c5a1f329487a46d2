-- uses: ip_zip_stability
-- Cache lifetimes by city, by state and map point, and by state.
WITH places AS (
    SELECT CASE WHEN grouping(geo_city) = 0 THEN 'city'
                WHEN grouping(geo_latitude) = 0 THEN 'state_point'
                ELSE 'state' END AS level,
           geo_city, geo_state, geo_country, geo_latitude, geo_longitude,
           avg(avg_stability_days) AS avg_stability_duration, count(*) AS total_ip_count,
           sum(change_count)::BIGINT AS total_change_count,
           round_even(round(0.8 * avg(avg_stability_days), 9), 0)::BIGINT
               AS recommended_cache_duration
    FROM ip_zip_stability JOIN geos ON geo_location = zip_code
    WHERE geo_type = 'zip' AND geo_country IN ('United States', 'Canada')
    GROUP BY geo_country, GROUPING SETS (
        (geo_city, geo_latitude, geo_longitude), (geo_state, geo_latitude, geo_longitude),
        (geo_state))
), named AS (
    SELECT *, recommended_cache_duration AS days FROM places
    WHERE coalesce(geo_city, geo_state) IS NOT NULL
      AND (level = 'state' OR NOT (isnan(geo_latitude) OR isnan(geo_longitude)))
)
SELECT * EXCLUDE (days),
       coalesce((days - min(days) OVER w) / nullif(max(days) OVER w - min(days) OVER w, 0), 0)
           AS shade
FROM named
WINDOW w AS (PARTITION BY level)
