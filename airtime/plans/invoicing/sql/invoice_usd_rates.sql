-- uses: invoice_totals
WITH dated AS (
    SELECT t.*, last_day(month_start) AS rate_date
    FROM invoice_totals t JOIN line_items USING (invoice_kind, invoice_id)
    WHERE line_no = 1 AND month_start IS NOT NULL
), offered AS (
    SELECT *, CASE currency WHEN 'CAD' THEN 1 / 1.40 WHEN 'EUR' THEN 1 / 0.95 END AS quoted,
           (SELECT rate__c::DOUBLE FROM crm_records
            WHERE object_name = 'exchange_rate' AND currency__c = currency AND rate__c IS NOT NULL
              AND start_date__c BETWEEN rate_date - 30 AND rate_date
            ORDER BY start_date__c DESC, id DESC LIMIT 1) AS kept
    FROM dated
)
SELECT invoice_kind, invoice_id, currency, rate_date,
       CASE WHEN currency = 'USD' THEN 'par' WHEN kept IS NOT NULL THEN 'stored'
            WHEN quoted IS NOT NULL THEN 'quoted' ELSE 'missing' END AS rate_source,
       if(currency = 'USD', 1, coalesce(kept, quoted)) AS usd_rate,
       invoice_total::DOUBLE * usd_rate AS total_usd
FROM offered
