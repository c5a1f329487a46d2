WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY occurrence_id ORDER BY date_time DESC, last_audit_id DESC) AS place
    FROM detections
), classed AS (
    SELECT date_trunc('month', date_time)::DATE AS month_start,
           CASE
               WHEN place > 1 THEN 'superseded'
               WHEN NOT EXISTS (SELECT 1 FROM broadcast_weeks
                                WHERE date_time >= bcw_start_datetime_match
                                  AND date_time < bcw_end_datetime_match) THEN 'calendar'
               WHEN NOT EXISTS (SELECT 1 FROM encodings e WHERE e.encoding_id = d.encoding_id)
                   THEN 'encoding'
               WHEN NOT EXISTS (SELECT 1 FROM channels c WHERE c.broadcaster_id = d.broadcaster_id)
                   THEN 'channel'
               ELSE 'clean'
           END AS verdict
    FROM ranked d
)
SELECT month_start, count(*) AS raw_rows,
       count(*) FILTER (verdict = 'superseded') AS superseded,
       count(*) FILTER (verdict = 'calendar') AS outside_calendar,
       count(*) FILTER (verdict = 'encoding') AS unknown_encoding,
       count(*) FILTER (verdict = 'channel') AS unknown_channel,
       count(*) FILTER (verdict = 'clean') AS clean
FROM classed GROUP BY month_start
