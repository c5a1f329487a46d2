SELECT line_id, invoice_kind, invoice_id, sfdc_advertiser_id, encoding_id, isci, bcw_index,
       li_label, category_orig, callsign, exclusion_details.*
FROM priced_lines
WHERE line_id IN (
    SELECT min(line_id) FROM priced_lines WHERE excluded AND invoice_kind = 'weekly'
    GROUP BY invoice_id, bcw_index, li_label, category_orig, affiliate, callsign, isci,
             spot_estimate, cable_estimate
    UNION ALL
    SELECT min(line_id) FROM priced_lines WHERE excluded AND invoice_kind = 'monthly'
    GROUP BY invoice_id, billing_month, sfdc_account_id, sfdc_advertiser_id, isci)
