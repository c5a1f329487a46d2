SELECT DISTINCT gclid, activity_session_id AS click_session_id, created_time AS click_timestamp,
       created_time::DATE AS click_date
FROM web_sessions WHERE gclid IS NOT NULL
QUALIFY rank() OVER (PARTITION BY gclid ORDER BY created_time) = 1
