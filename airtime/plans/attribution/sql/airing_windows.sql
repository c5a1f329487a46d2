-- uses: latest_detections, primary_channels, advertiser_match
SELECT occurrence_id, sfdc_advertiser_id, broadcaster_id, cost, neustar_id AS market_id,
       neustar_id > 800000 AS is_national, date_trunc('second', date_time) AS start_time,
       if(length_in_seconds = 0, 30, length_in_seconds) AS ad_length,
       start_time + to_seconds(ad_length + 300) AS end_time
FROM latest_detections
JOIN primary_channels USING (broadcaster_id)
JOIN advertiser_match USING (encoding_id)
JOIN latest_encodings USING (encoding_id)
WHERE origin = 'L' AND sfdc_advertiser_id IS NOT NULL AND dma_name NOT IN ('DIRECTV', 'DISH')
