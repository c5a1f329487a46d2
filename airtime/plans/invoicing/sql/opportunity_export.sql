-- uses: invoice_lines
WITH spans AS (
    SELECT bcm_index * 100 AS month_no, min(bcw_start_date) AS opens, max(bcw_end_date) AS closes
    FROM broadcast_weeks GROUP BY ALL
), counts AS (
    SELECT invoice_kind, invoice_id, count(DISTINCT [line_desc]) AS export_lines
    FROM invoice_lines GROUP BY ALL
)
SELECT invoice_kind, invoice_id, sfdc_account_id,
       if(invoice_kind = 'encoder',
          concat(sfdc_account_name, ' - ', strftime(month_start, '%B-%Y'), ' (', month_start,
                 ' - ', last_day(month_start), ')'),
          concat(sfdc_account_name, ' - ', invoice_title, ' (', opens, ' - ', closes, ')')
       ) AS op_name,
       strftime(month_start, '%B-%Y') AS month_name, month_start AS billing_start_date,
       last_day(month_start) AS billing_end_date, DATE '2025-01-15' AS close_date,
       description AS terms, export_lines
FROM line_items
JOIN counts USING (invoice_kind, invoice_id)
LEFT JOIN spans ON month_no = year(month_start) * 100 + month(month_start)
WHERE line_no = 1
