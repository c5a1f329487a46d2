-- uses: window_sessions
SELECT sfdc_advertiser_id, coalesce(calculated_source, 'unknown') AS calculated_source,
       count(*) AS pairs, count(DISTINCT activity_session_id) AS sessions,
       count(DISTINCT occurrence_id) AS airings, sum(credit_weight) AS credit
FROM window_sessions WHERE is_national AND neustar_country IN ('us', 'ca')
GROUP BY ALL
