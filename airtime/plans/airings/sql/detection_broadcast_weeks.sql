-- uses: latest_detections
SELECT occurrence_id, encoding_id, broadcaster_id, date_time, bcw_id, bcw_index, bcm_index,
       floor(bcw_index)::INT AS bcw_year, floor(bcm_index)::INT AS broadcast_year
FROM latest_detections
JOIN broadcast_weeks ON date_time >= bcw_start_datetime_match AND date_time < bcw_end_datetime_match
QUALIFY row_number() OVER (PARTITION BY occurrence_id ORDER BY bcw_id) = 1
