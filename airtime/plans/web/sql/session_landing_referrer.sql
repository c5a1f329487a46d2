SELECT activity_session_id, view_time AS landing_time, referrer,
       regexp_extract(split_part(regexp_replace(referrer, '(?s)^.*//', ''), '/', 1),
                      '([^.]*\.)?[^.]*$') AS base_domain
FROM pageviews
WHERE activity_session_id IN (SELECT activity_session_id FROM web_sessions)
QUALIFY row_number() OVER (
    PARTITION BY activity_session_id ORDER BY view_time, referrer NULLS FIRST) = 1
