WITH dated AS (
    SELECT 'detections' AS source_table, date_time::DATE AS day FROM detections
    UNION ALL
    SELECT 'web_sessions', created_time::DATE FROM web_sessions
), mondays AS (
    SELECT DISTINCT source_table, bcw_start_date AS monday
    FROM (SELECT source_table, min(day) AS earliest, max(day) AS latest FROM dated GROUP BY ALL)
    JOIN broadcast_weeks ON bcw_start_date BETWEEN date_trunc('week', earliest) AND latest
    WHERE isodow(bcw_start_date) = 1
)
SELECT source_table, 'day' AS grain, day AS period_start, day + 1 AS period_end,
       count(*) AS row_count
FROM dated GROUP BY ALL
UNION ALL
SELECT source_table, 'month', date_trunc('month', day)::DATE, last_day(day) + 1, count(*)
FROM dated GROUP BY ALL
UNION ALL
SELECT m.source_table, 'week', monday, monday + 7, count(day)
FROM mondays m
LEFT JOIN dated d ON d.source_table = m.source_table AND day >= monday AND day < monday + 7
GROUP BY ALL
