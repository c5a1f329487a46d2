-- uses: window_sessions
WITH activity AS (
    SELECT sfdc_advertiser_id, start_time AS instant, true AS is_airing, cost, false AS is_explained
    FROM airing_windows
    UNION ALL
    SELECT sfdc_advertiser_id, session_timestamp, false, NULL,
           activity_session_id IN (SELECT activity_session_id FROM window_sessions
                                   WHERE is_national OR market_id = neustar_dma_id)
    FROM session_latest WHERE sfdc_advertiser_id IS NOT NULL AND neustar_country IN ('us', 'ca')
)
SELECT sfdc_advertiser_id, date_trunc('week', instant)::DATE AS week_start,
       count(*) FILTER (is_airing) AS airings, coalesce(sum(cost), 0)::DECIMAL(28,4) AS spend,
       count(*) FILTER (NOT is_airing) AS sessions,
       count(*) FILTER (is_explained) AS attributed_sessions,
       spend::DOUBLE / nullif(attributed_sessions, 0) AS spend_per_attributed
FROM activity GROUP BY sfdc_advertiser_id, week_start
