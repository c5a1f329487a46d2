-- uses: ranked_reports
SELECT activity_session_id, session_timestamp, sfdc_advertiser_id, calculated_source, url, gclid,
       neustar_country, neustar_dma_id, device_type, is_bot, reports
FROM ranked_reports WHERE place = 1
