-- uses: billable_rows
SELECT line_id, invoice_kind, invoice_id, sfdc_advertiser_id, encoding_id, isci, li_label, li_price,
       bcw_index, affiliate, callsign, encoder_id
FROM priced_lines
WHERE line_id IN (
    SELECT min(line_id) FROM billable_rows WHERE invoice_kind = 'weekly'
    GROUP BY invoice_id, bcw_index, li_label, affiliate, callsign, isci
    UNION ALL
    SELECT min(line_id) FROM billable_rows WHERE invoice_kind = 'monthly'
    GROUP BY invoice_id, billing_month, sfdc_account_id, sfdc_advertiser_id, isci
    UNION ALL
    SELECT min(line_id) FROM billable_rows WHERE invoice_kind = 'encoder'
    GROUP BY invoice_id, per_device, if(per_device, encoder_id::VARCHAR, li_label), encoding_id,
             isci)
