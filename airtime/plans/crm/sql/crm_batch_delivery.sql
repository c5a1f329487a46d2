-- Every column but the batch id.
SELECT format_id,
       if(EXISTS (SELECT 1 FROM crm_records
                  WHERE object_name = 'format' AND format_id__c = format_id),
          'update', 'insert') AS sync_action,
       if(format_name IS NULL OR profile_id IS NULL, 'failed', 'sent') AS outcome,
       CASE WHEN format_name IS NULL THEN 'missing name'
            WHEN profile_id IS NULL THEN 'missing profile' END AS error_text
FROM formats
