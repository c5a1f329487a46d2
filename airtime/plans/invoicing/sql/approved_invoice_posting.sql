-- uses: invoice_lines, invoice_crm_records
SELECT invoice_kind, invoice_id, l.line_no, l.line_desc, sfdc_account_id,
       if(sfdc_account_id = 'ACC000000002', NULL, sfdc_advertiser_id) AS sfdc_advertiser_id,
       quantity, if(sfdc_account_id = 'ACC000000002', NULL, price) AS unit_price,
       if(sfdc_account_id = 'ACC000000002', total, NULL) AS total_price
FROM invoice_lines l JOIN line_items head USING (invoice_kind, invoice_id)
WHERE head.line_no = 1
  AND invoice_id IN (SELECT invoice_id FROM invoice_crm_records
                     WHERE object_name = 'task' AND record_type_id = 'invoice_review'
                       AND lower(status) = 'approve to bill')
  AND invoice_id NOT IN (SELECT invoice_id FROM invoice_crm_records
                         WHERE object_name = 'opportunity')
QUALIFY row_number() OVER (
    PARTITION BY invoice_kind, invoice_id, l.line_desc ORDER BY l.line_no) = 1
