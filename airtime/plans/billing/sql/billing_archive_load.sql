-- uses: detection_broadcast_weeks, billing_encodings_rebuild
SELECT occurrence_id, encoding_id, date_time, broadcaster_id, bcw_index, bcm_index,
       sfdc_account_id, sfdc_advertiser_id, sfdc_rate_card_id, unit_rate
FROM detection_broadcast_weeks JOIN billing_encodings_rebuild USING (encoding_id)
