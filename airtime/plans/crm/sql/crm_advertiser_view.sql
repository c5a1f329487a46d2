SELECT r.id AS sfdc_advertiser_id, r.name AS sfdc_advertiser_name, r.account__c AS sfdc_account_id,
       a.name AS sfdc_account_name, r.match_type__c AS match_type, r.format_id__c AS format_id,
       r.enc_product_code__c AS enc_product_code, r.enc_advertiser__c AS enc_advertiser,
       r.product_code_list__c AS product_code_list, r.related_rate_card__c AS sfdc_rate_card_id,
       card.name AS rate_card_name, card.currency__c AS rate_card__currency,
       card.billing_type__c AS rate_card__billing_type, card.rate__c AS rate_card__rate
FROM crm_records r
LEFT JOIN crm_records a ON a.object_name = 'account' AND a.id = r.account__c
LEFT JOIN crm_records card ON card.object_name = 'rate_card' AND card.id = r.related_rate_card__c
WHERE r.object_name = 'advertiser'
