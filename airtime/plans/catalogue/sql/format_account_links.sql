SELECT f.format_id, f.customer_id, max(a.id) AS sfdc_account_id,
       arg_max_null(a.name, a.id) AS sfdc_account_name, count(DISTINCT a.id) AS linked_accounts
FROM formats f
LEFT JOIN crm_records c ON c.object_name = 'customer' AND c.customer_id__c = f.customer_id
LEFT JOIN crm_records a ON a.object_name = 'account' AND a.id = c.account__c
GROUP BY f.format_id, f.customer_id
