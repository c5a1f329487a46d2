-- uses: latest_detections, advertiser_match
SELECT id AS purchase_order_id, name AS po_number, account__c AS sfdc_account_id,
       advertiser__c AS sfdc_advertiser_id, format_id__c AS format_id, start_date__c AS start_date,
       end_date__c AS end_date,
       (SELECT count(*) FROM latest_detections JOIN advertiser_match m USING (encoding_id)
        WHERE m.sfdc_advertiser_id = advertiser__c
          AND (format_id__c IS NULL OR m.format_id = format_id__c)
          AND (start_date__c IS NULL OR date_time::DATE >= start_date__c)
          AND (end_date__c IS NULL OR date_time::DATE <= end_date__c)) AS airings
FROM crm_records WHERE object_name = 'purchase_order' AND active_po__c
