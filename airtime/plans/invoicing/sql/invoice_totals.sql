-- uses: invoice_lines
SELECT invoice_kind, invoice_id, billing_month, sfdc_account_id, l.currency, count(*) AS line_count,
       coalesce(sum(quantity), 0)::DECIMAL(28,4) AS total_quantity,
       coalesce(sum(total) FILTER (l.line_id IS NULL), 0)::DECIMAL(28,4) AS adjustment,
       coalesce(sum(total), 0)::DECIMAL(28,4) AS invoice_total
FROM invoice_lines l JOIN line_items head USING (invoice_kind, invoice_id)
WHERE head.line_no = 1
GROUP BY ALL
