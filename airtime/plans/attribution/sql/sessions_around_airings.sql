-- uses: airing_windows, session_latest
SELECT occurrence_id, activity_session_id, sfdc_advertiser_id, calculated_source, ad_length,
       (epoch_us(session_timestamp) - epoch_us(start_time)) // 1000000 AS time_diff
FROM airing_windows JOIN session_latest USING (sfdc_advertiser_id)
WHERE is_national AND neustar_country IN ('us', 'ca') AND time_diff BETWEEN -600 AND 600
