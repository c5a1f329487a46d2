SELECT id AS task_id, invoice_id__c AS invoice_id, status AS old_status,
       if(lower(status) = 'not approved', 'Review Invoice - adjustments made',
          'Opportunity Created') AS new_status
FROM crm_records
WHERE object_name = 'task' AND record_type_id = 'invoice_review'
  AND lower(status) IN ('not approved', 'approve to bill')
