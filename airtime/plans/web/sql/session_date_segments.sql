WITH days AS (
    SELECT DISTINCT activity_session_id, created_time, created_time::DATE AS d,
           date_trunc('week', created_time)::DATE AS monday
    FROM web_sessions
)
SELECT activity_session_id, created_time, d AS segments_date, dayname(d) AS segments_day_of_week,
       monday AS segments_week, date_trunc('month', d)::DATE AS segments_month,
       date_trunc('quarter', d)::DATE AS segments_quarter, year(d)::INT AS segments_year,
       concat(monday, '/', monday + 6) AS segments_week_label,
       strftime(d, '%Y-%m') AS segments_month_label,
       concat(year(d), 'Q', quarter(d)) AS segments_quarter_label,
       ((day(d) + 2) // 7 + 1)::INT AS week_within_month,
       strftime(created_time, '%Y-%m-%d %H:%M:%S') AS timestamp_text
FROM days
