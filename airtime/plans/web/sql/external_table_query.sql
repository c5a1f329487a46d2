SELECT created_time::DATE AS segments_date, coalesce(device_type, 'unknown') AS device_type,
       count(*) AS row_count, count(DISTINCT activity_session_id) AS sessions,
       count(*) FILTER (is_bot) AS bot_rows
FROM web_sessions WHERE year(created_time) = 2024 AND month(created_time) = 11
GROUP BY ALL
