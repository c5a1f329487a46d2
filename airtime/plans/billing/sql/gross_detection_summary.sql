-- uses: detection_broadcast_weeks, billing_encodings_rebuild
WITH airings AS (
    SELECT bcm_index, sfdc_account_id, sfdc_advertiser_id, format_id,
           EXISTS (SELECT 1 FROM channels c
                   WHERE c.broadcaster_id = d.broadcaster_id AND dma_name IN ('DIRECTV', 'DISH')
           ) AS is_satellite
    FROM detection_broadcast_weeks d JOIN billing_encodings_rebuild USING (encoding_id)
    WHERE NOT format_deleted AND NOT customer_deleted AND NOT profile_deleted
), gross AS (
    SELECT *, count(*) AS gross_detections, count(*) FILTER (NOT is_satellite) AS terrestrial
    FROM airings GROUP BY ALL
)
SELECT * EXCLUDE (terrestrial),
       (sum(gross_detections) OVER by_advertiser)::BIGINT AS advertiser_total,
       (sum(gross_detections) OVER by_format)::BIGINT AS format_total,
       (sum(gross_detections) OVER by_account)::BIGINT AS account_total,
       (sum(terrestrial) OVER by_advertiser)::BIGINT AS advertiser_total_no_satellite,
       (sum(terrestrial) OVER by_format)::BIGINT AS format_total_no_satellite,
       (sum(terrestrial) OVER by_account)::BIGINT AS account_total_no_satellite
FROM gross
WINDOW by_advertiser AS (PARTITION BY bcm_index, sfdc_advertiser_id),
       by_format AS (PARTITION BY bcm_index, format_id),
       by_account AS (PARTITION BY bcm_index, sfdc_account_id)
