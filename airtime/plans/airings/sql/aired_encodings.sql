-- uses: latest_detections
SELECT encoding_id, count(*) AS airings, count(DISTINCT broadcaster_id) AS broadcasters,
       min(date_time) AS first_aired, max(date_time) AS last_aired
FROM latest_detections
WHERE encoding_id IN (SELECT encoding_id FROM encodings)
GROUP BY encoding_id
