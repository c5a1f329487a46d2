-- Every session report with its place among the reports of its session, overall and on its day.
WITH ranked AS (
    SELECT *, created_time::DATE AS segments_date,
           date_trunc('second', created_time) AS session_timestamp,
           count(*) OVER (PARTITION BY activity_session_id) AS reports,
           row_number() OVER (
               PARTITION BY activity_session_id
               ORDER BY created_time DESC, sfdc_advertiser_id DESC NULLS LAST,
                        calculated_source DESC NULLS LAST, url DESC NULLS LAST,
                        gclid DESC NULLS LAST, ip_address DESC NULLS LAST, zip_code DESC NULLS LAST,
                        neustar_dma_id DESC NULLS LAST, neustar_country DESC NULLS LAST,
                        neustar_state DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST,
                        device_type DESC NULLS LAST, is_bot DESC NULLS LAST) AS place
    FROM web_sessions
)
SELECT *, rank() OVER (PARTITION BY activity_session_id, segments_date ORDER BY place) AS day_place
FROM ranked
