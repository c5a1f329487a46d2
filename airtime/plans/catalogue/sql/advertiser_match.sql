-- uses: latest_encodings, rule_claims
SELECT encoding_id, format_id, product_code, advertiser, c.id AS sfdc_advertiser_id,
       c.name AS sfdc_advertiser_name, c.match_type__c AS match_type,
       c.related_rate_card__c AS sfdc_rate_card_id
FROM latest_encodings LEFT JOIN rule_claims c USING (encoding_id, last_audit_id)
QUALIFY row_number() OVER (PARTITION BY encoding_id ORDER BY c.tier, c.id) = 1
