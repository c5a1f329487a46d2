WITH views AS (
    SELECT ip_address, view_time, upper(replace(zip_code, ' ', '')) AS zip_code
    FROM pageviews WHERE ip_address IS NOT NULL AND neustar_country IN ('us', 'ca')
), paired AS (
    SELECT *, lag(view_time) OVER w AS prev_view_time, lag(zip_code) OVER w AS prev_zip_code
    FROM views
    WINDOW w AS (PARTITION BY ip_address ORDER BY view_time, zip_code NULLS FIRST)
)
SELECT *, (epoch_us(view_time) - epoch_us(prev_view_time)) // 86400000000 AS stability_days,
       zip_code IS DISTINCT FROM prev_zip_code AS has_changed
FROM paired WHERE prev_view_time IS NOT NULL
