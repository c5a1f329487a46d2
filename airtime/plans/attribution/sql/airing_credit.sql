-- uses: window_sessions, session_traffic_source
-- The sessions credited to each airing that has some.
SELECT occurrence_id,
       list({activity_session_id: activity_session_id, calculated_source: calculated_source,
             activity_source: activity_source, time_diff: time_diff, credit_weight: credit_weight}
            ORDER BY time_diff, activity_session_id) AS attributed_sessions,
       sum(credit_weight) AS total_credit
FROM window_sessions JOIN session_traffic_source USING (activity_session_id)
WHERE (is_national OR neustar_dma_id = market_id) AND neustar_country IN ('us', 'ca')
  AND calculated_source IN ('google-ppc', 'direct', 'other', 'bing', 'google-organic', 'yahoo')
GROUP BY occurrence_id
