-- uses: invoice_numbers
-- The CRM records that name an invoice, once for each spelling of its id.
SELECT ours.spelling AS invoice_id, r.*
FROM crm_records r
JOIN invoice_numbers theirs ON theirs.spelling = r.invoice_id__c
JOIN invoice_numbers ours USING (number)
