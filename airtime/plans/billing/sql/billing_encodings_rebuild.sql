-- uses: advertiser_match, format_account_links
SELECT encoding_id, format_id, sfdc_account_id, sfdc_advertiser_id, sfdc_rate_card_id,
       card.currency__c AS currency, card.billing_type__c AS billing_type,
       card.rate__c AS unit_rate, format_deleted, customer_deleted, profile_deleted
FROM advertiser_match
LEFT JOIN formats USING (format_id)
LEFT JOIN format_account_links USING (format_id)
LEFT JOIN crm_records own ON own.id = sfdc_advertiser_id AND own.account__c = sfdc_account_id
LEFT JOIN crm_records card ON card.object_name = 'rate_card' AND card.id = own.related_rate_card__c
