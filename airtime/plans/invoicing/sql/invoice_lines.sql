-- uses: line_items
-- The lines of all invoices, adjustments included.
WITH sums AS (
    SELECT invoice_kind, invoice_id, count(*) AS items, coalesce(sum(li_total), 0) AS raw
    FROM line_items GROUP BY ALL
), invoices AS (
    SELECT invoice_kind, invoice_id, items, upper(coalesce(currency, 'USD')) AS currency,
           min_applied_at = 'account' AND min_value <> 0 AND raw < min_value AS too_low,
           max_applied_at = 'account' AND max_value <> 0 AND raw > max_value AS too_high,
           (if(too_low, min_value, max_value) - raw)::DECIMAL(18,4) AS difference
    FROM line_items JOIN sums USING (invoice_kind, invoice_id) WHERE line_no = 1
)
SELECT invoice_kind, invoice_id, line_no::INT AS line_no, line_id, line_desc,
       li_quantity AS quantity, li_price AS price, li_total AS total, invoices.currency
FROM line_items JOIN invoices USING (invoice_kind, invoice_id)
UNION ALL
SELECT invoice_kind, invoice_id, (items + 1)::INT, NULL,
       if(too_low, 'Monthly Minimum Adjustment', 'Monthly Maximum Adjustment'), 1, difference,
       difference, currency
FROM invoices WHERE invoice_kind <> 'weekly' AND (too_low OR too_high)
