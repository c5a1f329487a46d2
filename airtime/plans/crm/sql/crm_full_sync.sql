-- uses: crm_dimension_sync, crm_encoder_sync, crm_new_codes
WITH offered (stage, external_id, code, crm_id, sync_action, record_name) AS (
    SELECT object_name, external_id, NULL, crm_id, sync_action, record_name FROM crm_dimension_sync
    UNION ALL
    SELECT object_name, external_id, NULL, crm_id::VARCHAR, sync_action, record_name
    FROM crm_encoder_sync
    UNION ALL
    SELECT object_name, customer_id, code, NULL, 'insert', code FROM crm_new_codes
), sent_formats AS (
    SELECT crm_id, format_id, customer_id, profile_id
    FROM offered JOIN formats ON format_id = external_id
    WHERE stage = 'format' AND record_name IS NOT NULL
), lookups AS (
    SELECT id, coalesce(format_id, format_id__c) AS external_id,
           unnest(['customer', 'profile']) AS parent, unnest([customer__c, profile__c]) AS link,
           unnest(if(format_id IS NULL, [customer_id__c, profile_id__c], [customer_id, profile_id]))
               AS wanted
    FROM (SELECT * FROM crm_records WHERE object_name = 'format')
    FULL JOIN sent_formats ON id = crm_id
), parents (parent, wanted) AS (
    SELECT object_name, if(object_name = 'customer', customer_id__c, profile_id__c) FROM crm_records
    UNION ALL
    SELECT stage, external_id FROM offered WHERE sync_action = 'insert' AND record_name IS NOT NULL
)
SELECT * EXCLUDE (record_name), if(record_name IS NULL, 'failed', 'sent') AS outcome FROM offered
UNION ALL
SELECT parent || '_lookup', external_id, NULL, id, 'update', 'sent'
FROM lookups JOIN parents USING (parent, wanted)
WHERE link IS NULL GROUP BY parent, external_id, id HAVING count(*) = 1
