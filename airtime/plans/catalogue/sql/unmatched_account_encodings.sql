-- uses: latest_encodings
SELECT encoding_id, format_id, format_name, customer_id, customer_name, profile_name
FROM latest_encodings JOIN formats USING (format_id)
WHERE customer_id IS NOT NULL AND profile_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM crm_records WHERE object_name = 'customer' AND customer_id__c = customer_id)
