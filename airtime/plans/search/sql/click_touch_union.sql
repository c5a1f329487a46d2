WITH touches AS (
    SELECT click_view_gclid AS gclid, 'click' AS touch_kind, NULL AS touch_id,
           segments_date AS touch_date, NULL AS touch_time, campaign_id, NULL AS calculated_source,
           NULL AS duration
    FROM ad_reports WHERE report_type = 'click'
    UNION
    SELECT gclid, 'session', activity_session_id, created_time::DATE, created_time, NULL,
           calculated_source, NULL
    FROM web_sessions
    UNION
    SELECT gclid, 'call', call_id, start_time_utc::DATE, start_time_utc, NULL, NULL, duration
    FROM phone_calls
)
SELECT * FROM touches WHERE gclid NOT IN ('', 'None')
