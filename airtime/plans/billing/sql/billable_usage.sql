-- uses: billing_encodings_rebuild, latest_encodings, detection_broadcast_weeks, primary_shows
WITH billed AS (
    SELECT encoding_id, billing_type AS invoice_kind, sfdc_account_id, sfdc_advertiser_id,
           sfdc_rate_card_id
    FROM billing_encodings_rebuild WHERE NOT (format_deleted OR customer_deleted OR profile_deleted)
), uses (encoding_id, billing_month, li_label, bcw_index, broadcaster_id, encoder_id) AS (
    SELECT w.encoding_id, replace(bcm_index::VARCHAR, '.', '-'),
           CASE WHEN invoice_kind = 'monthly' THEN 'Detections' WHEN is_hispanic THEN 'Hispanic'
                WHEN is_canadian THEN 'Canadian' WHEN is_network THEN 'Network'
                WHEN is_cable THEN 'Cable' ELSE 'Spot' END,
           if(invoice_kind = 'weekly', bcw_index, NULL),
           if(invoice_kind = 'weekly', w.broadcaster_id, NULL), NULL
    FROM detection_broadcast_weeks w
    JOIN billed USING (encoding_id)
    JOIN latest_detections USING (occurrence_id)
    LEFT JOIN primary_shows ON show_id = tv_show_id
    WHERE invoice_kind IN ('weekly', 'monthly')
    UNION ALL
    SELECT encoding_id, strftime(encoded_timestamp, '%Y-%m'), 'Encodes', NULL, NULL,
           if(sfdc_account_id = 'ACC000000001', encoder_id, NULL)
    FROM latest_encodings JOIN billed USING (encoding_id)
    WHERE invoice_kind = 'encoder' AND encoded_timestamp IS NOT NULL
)
SELECT *, count(*) AS units FROM uses JOIN billed USING (encoding_id) GROUP BY ALL
