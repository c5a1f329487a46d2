-- uses: detection_clone_expansion, detection_broadcast_weeks, primary_channels, encodings_lake_load
SELECT x.occurrence_id, x.clone_seq, x.encoding_id, x.date_time, d.cost,
       coalesce(d.tv_show_id, -10) AS tv_show_id,
       coalesce(d.group_occurrence_id, -6) AS group_occurrence_id,
       c.callsign, c.dma_name, c.dma_rank, c.neustar_id, g.geo_country, e.isci, e.sfdc_account_id,
       e.sfdc_advertiser_id, e.length_in_seconds, w.bcw_index, w.bcm_index,
       x.date_time::DATE AS segments_date,
       ((day(x.date_time) + 2) // 7 + 1)::INT AS week_within_month
FROM detection_clone_expansion x
JOIN latest_detections d USING (occurrence_id)
JOIN detection_broadcast_weeks w USING (occurrence_id)
LEFT JOIN primary_channels c ON c.broadcaster_id = x.broadcaster_id
LEFT JOIN geos g ON g.geo_type = 'dma' AND g.geo_neustar_id = c.neustar_id
LEFT JOIN encodings_lake_load e ON e.encoding_id = x.encoding_id
QUALIFY row_number() OVER (PARTITION BY x.occurrence_id, x.clone_seq ORDER BY g.geo_location) = 1
