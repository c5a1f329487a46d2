-- uses: invoice_totals, invoice_crm_records
SELECT t.invoice_kind, t.invoice_id, r.id AS task_id,
       if(r.id IS NULL, 'insert', 'update') AS sync_action, t.billing_month, t.sfdc_account_id,
       invoice_total,
       concat('Review ', t.invoice_kind, ' invoice ', t.invoice_id, ' for ', sfdc_account_name)
           AS subject
FROM invoice_totals t
JOIN line_items head USING (invoice_kind, invoice_id)
LEFT JOIN invoice_crm_records r ON r.object_name = 'task' AND r.invoice_id = t.invoice_id
WHERE head.line_no = 1
