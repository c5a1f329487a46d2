SELECT * FROM ad_reports
WHERE report_type = 'click'
  AND customer_id IN (SELECT ad_customer_id__c FROM crm_records WHERE object_name = 'ad_account')
