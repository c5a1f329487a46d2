-- uses: detections_lake_load, primary_shows
SELECT bcm_index, sfdc_advertiser_id, tv_show_id, id AS show_record_id, show_name,
       if(id IS NULL, NULL, coalesce(length, 0)) AS show_length, count(*) AS airings,
       count(DISTINCT encoding_id) AS creatives, count(DISTINCT callsign) AS stations,
       coalesce(sum(length_in_seconds), 0)::BIGINT AS ad_seconds
FROM detections_lake_load LEFT JOIN primary_shows ON show_id = tv_show_id
GROUP BY ALL
