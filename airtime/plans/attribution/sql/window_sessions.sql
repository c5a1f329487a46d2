-- uses: airing_windows, session_latest
-- Each airing with every session of its advertiser inside its window.
SELECT *, date_diff('second', start_time, session_timestamp) AS time_diff,
       exp(-0.01 * time_diff) AS credit_weight
FROM airing_windows JOIN session_latest USING (sfdc_advertiser_id)
WHERE session_timestamp BETWEEN start_time AND end_time
