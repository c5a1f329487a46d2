-- uses: review_task_sync, review_task_advance, invoice_statement_export, monthly_detail_counts, approved_invoice_posting
SELECT t.invoice_kind, t.invoice_id, t.task_id, sync_action, invoice_total,
       coalesce(nullif(account_manager, ''), 'unknown') AS task_owner,
       'https://statements.example/' || main_path AS statement_link,
       if(sync_action = 'insert', 'Review Invoice', coalesce(new_status, r.status)) AS task_status,
       invoice_iscis, invoice_detections,
       (SELECT count(*) FROM approved_invoice_posting p
        WHERE p.invoice_kind = t.invoice_kind AND p.invoice_id = t.invoice_id) AS posted_lines
FROM review_task_sync t
JOIN line_items head USING (invoice_kind, invoice_id)
JOIN invoice_statement_export USING (invoice_kind, invoice_id)
LEFT JOIN review_task_advance a ON a.task_id = t.task_id
LEFT JOIN crm_records r ON r.id = t.task_id
LEFT JOIN monthly_detail_counts c
       ON t.invoice_kind = 'monthly' AND c.invoice_id = t.invoice_id AND c.row_no = 1
WHERE head.line_no = 1
