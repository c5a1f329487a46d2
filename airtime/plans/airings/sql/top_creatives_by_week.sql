-- uses: detection_broadcast_weeks
SELECT bcw_index,
       (row_number() OVER (PARTITION BY bcw_index ORDER BY count(*) DESC, encoding_id))::INT
           AS rank_no,
       encoding_id, count(*) AS airings,
       count(*) / sum(count(*)) OVER (PARTITION BY bcw_index) AS week_share
FROM detection_broadcast_weeks WHERE encoding_id IS NOT NULL
GROUP BY bcw_index, encoding_id
QUALIFY rank_no <= 10
