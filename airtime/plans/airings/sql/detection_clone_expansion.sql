-- uses: latest_detections, current_encodings
SELECT occurrence_id, 0 AS clone_seq, encoding_id, encoding_id AS source_encoding_id, date_time,
       broadcaster_id
FROM latest_detections
UNION ALL
SELECT occurrence_id, (row_number() OVER (PARTITION BY occurrence_id ORDER BY e.encoding_id))::INT,
       e.encoding_id, d.encoding_id, date_time, broadcaster_id
FROM latest_detections d JOIN current_encodings e ON e.clone_of = d.encoding_id
