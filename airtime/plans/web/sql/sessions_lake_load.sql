-- uses: ranked_reports
WITH sessions AS (SELECT * FROM ranked_reports WHERE day_place = 1),
places AS (SELECT * FROM geos WHERE geo_country IN ('United States', 'Canada')),
located AS (
    SELECT s.*, coalesce(
        (SELECT geo_location FROM places WHERE geo_type = 'zip' AND geo_location = zip_code),
        (SELECT min(geo_location) FROM places
         WHERE geo_type = 'dma' AND geo_neustar_id = neustar_dma_id
           AND neustar_country IN ('us', 'ca'))) AS geo_location
    FROM sessions s
)
SELECT activity_session_id, segments_date, session_timestamp, sfdc_advertiser_id,
       calculated_source, gclid, bcw_index, bcm_index, geo_location, geo_type, geo_city, geo_state,
       geo_neustar_id, ((day(segments_date) + 2) // 7 + 1)::INT AS week_within_month,
       'DIGITAL' AS segments_media
FROM located
JOIN broadcast_weeks
    ON created_time >= bcw_start_datetime_match AND created_time < bcw_end_datetime_match
LEFT JOIN places USING (geo_location)
QUALIFY row_number() OVER (PARTITION BY activity_session_id, segments_date ORDER BY bcw_id) = 1
