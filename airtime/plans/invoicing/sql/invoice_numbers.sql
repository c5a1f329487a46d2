-- Every spelling of an invoice id that is a number, with that number in a standard form.
SELECT spelling,
       regexp_replace(if(contains(spelling, '.'), spelling, spelling || '.'), '^0+|0+$', '', 'g')
           AS number
FROM (SELECT invoice_id AS spelling FROM priced_lines UNION SELECT invoice_id__c FROM crm_records)
WHERE regexp_full_match(spelling, '[0-9]+(\.[0-9]+)?')
