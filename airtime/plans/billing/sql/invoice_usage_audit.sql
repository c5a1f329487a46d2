-- uses: billing_archive_load
WITH both_sides AS (
    SELECT replace(bcm_index::VARCHAR, '.', '-') AS billing_month, encoding_id, occurrence_id,
           sfdc_account_id AS account, sfdc_advertiser_id AS advertiser
    FROM billing_archive_load
    UNION ALL BY NAME
    SELECT billing_month, encoding_id, invoice_id, excluded, li_quantity
    FROM priced_lines WHERE invoice_kind IN ('weekly', 'monthly') AND encoding_id IS NOT NULL
)
SELECT billing_month, encoding_id, max(account) AS sfdc_account_id,
       max(advertiser) AS sfdc_advertiser_id, count(occurrence_id) AS airings,
       count(DISTINCT invoice_id) FILTER (excluded IS NOT TRUE AND li_quantity IS NOT NULL)
           AS billed_invoices,
       count(DISTINCT invoice_id) FILTER (excluded) AS excluded_invoices,
       CASE WHEN billed_invoices > 0 AND airings = 0 THEN 'not_aired'
            WHEN billed_invoices > 1 THEN 'billed_repeatedly'
            WHEN billed_invoices = 1 THEN 'billed'
            WHEN excluded_invoices > 0 THEN 'excluded'
            WHEN count(invoice_id) > 0 THEN 'unpriced' ELSE 'unbilled' END AS finding
FROM both_sides GROUP BY billing_month, encoding_id
