-- uses: window_sessions
SELECT sfdc_advertiser_id, time_diff AS seconds_since_airing, count(*) AS pairs
FROM window_sessions WHERE neustar_dma_id = market_id
GROUP BY ALL
