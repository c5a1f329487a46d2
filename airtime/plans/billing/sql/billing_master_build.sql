-- uses: detections_lake_load
-- Every column but the run's audit id.
SELECT occurrence_id, clone_seq, bcm_index, encoding_id, date_time, callsign, isci,
       sfdc_account_id, sfdc_advertiser_id, r.match_type__c AS match_type,
       r.related_rate_card__c AS sfdc_rate_card_id, card.name AS rate_card_name,
       card.currency__c AS currency, card.billing_type__c AS billing_type, card.rate__c AS unit_rate
FROM detections_lake_load
LEFT JOIN crm_records r ON r.object_name = 'advertiser' AND r.id = sfdc_advertiser_id
LEFT JOIN crm_records card ON card.object_name = 'rate_card' AND card.id = r.related_rate_card__c
