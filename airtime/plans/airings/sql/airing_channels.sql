-- uses: latest_detections
SELECT occurrence_id, broadcaster_id, affiliate, callsign, dma_id
FROM latest_detections JOIN channels USING (broadcaster_id)
QUALIFY row_number() OVER (
    PARTITION BY occurrence_id
    ORDER BY affiliate NULLS FIRST, callsign NULLS FIRST, dma_id NULLS FIRST) = 1
