-- uses: latest_encodings
WITH codes AS (
    SELECT unnest(['product_code', 'advertiser_code']) AS object_name, customer_id,
           unnest([product_code, advertiser]) AS typed, false AS is_known
    FROM latest_encodings JOIN formats USING (format_id)
    UNION ALL
    SELECT object_name, customer_id__c, name, true FROM crm_records
)
SELECT object_name, customer_id,
       regexp_replace(typed, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code,
       count(*) AS encodings
FROM codes WHERE customer_id IS NOT NULL AND code <> ''
GROUP BY ALL HAVING NOT bool_or(is_known)
