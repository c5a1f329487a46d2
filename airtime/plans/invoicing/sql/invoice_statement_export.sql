-- uses: invoice_totals, invoice_details, invoice_exclusions
WITH safe AS (
    SELECT invoice_kind, invoice_id,
           if(invoice_kind = 'encoder', 'encoders', invoice_kind) AS folder,
           regexp_replace(
               coalesce(nullif(COLUMNS(['billing_month', 'sfdc_account_name', 'invoice_title',
                                        'invoice_id', 'account_manager']), ''), 'unknown'),
               '[^\pL\pN_.-]', '_', 'g') AS "safe_\0"
    FROM line_items WHERE line_no = 1
)
SELECT invoice_kind, invoice_id,
       concat('invoice_', safe_billing_month, '_', safe_sfdc_account_name, '_',
              if(invoice_kind = 'encoder', '', safe_invoice_title || '_'), safe_invoice_id
       ) AS file_name,
       concat_ws('/', 'invoices', safe_billing_month, folder, file_name) AS main_path,
       concat_ws('/', 'invoices', safe_billing_month, 'for_csms', safe_account_manager, folder,
                 file_name) AS manager_path,
       line_count AS summary_rows,
       (SELECT count(*) FROM invoice_details d
        WHERE d.invoice_kind = s.invoice_kind AND d.invoice_id = s.invoice_id) AS detail_rows,
       (SELECT count(*) FROM invoice_exclusions x
        WHERE x.invoice_kind = s.invoice_kind AND x.invoice_id = s.invoice_id) AS exclusion_rows
FROM safe s JOIN invoice_totals USING (invoice_kind, invoice_id)
