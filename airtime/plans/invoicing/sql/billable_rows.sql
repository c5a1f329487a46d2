-- The priced rows that go on an invoice.
WITH described AS (
    SELECT *, coalesce(sfdc_account_id = 'ACC000000001', false) AS per_device,
           CASE WHEN regexp_full_match(billing_month, '[0-9]{4}-(0[1-9]|1[0-2])')
                     AND billing_month >= '0001'
                THEN (billing_month || '-01')::DATE END AS month_start
    FROM priced_lines
)
SELECT * FROM described
WHERE CASE invoice_kind
    WHEN 'encoder' THEN last_day(month_start) < DATE '2025-01-15'
                        AND (per_device OR li_total IS NOT NULL)
    WHEN 'weekly' THEN excluded IS NOT TRUE
    WHEN 'monthly' THEN excluded IS NOT TRUE AND li_quantity IS NOT NULL
END
