-- uses: encoding_versions
-- Every rule that claims a version of an encoding, with its tier.
WITH rules AS (SELECT * FROM crm_records WHERE object_name = 'advertiser'),
claims AS (
    SELECT e.encoding_id, e.last_audit_id, r.id, r.name, r.account__c, r.match_type__c,
           r.related_rate_card__c,
           CASE
               WHEN r.match_type__c = 'encoding_product_code_multiple'
                    AND e.format_id = r.format_id__c
                    AND list_contains(string_split(replace(r.product_code_list__c, '"', ''), ','),
                                      e.product_code) THEN 1
               WHEN r.match_type__c = 'encoding_product_code' AND e.format_id = r.format_id__c
                    AND e.product_code = r.enc_product_code__c THEN 2
               WHEN r.match_type__c = 'encoding_product_code_ignore_format'
                    AND e.product_code = r.enc_product_code__c THEN 3
               WHEN r.match_type__c = 'encoding_advertiser' AND e.format_id = r.format_id__c
                    AND e.advertiser = r.enc_advertiser__c THEN 4
               WHEN r.match_type__c = 'encoding_advertiser_ignore_format'
                    AND e.advertiser = r.enc_advertiser__c THEN 5
               WHEN r.match_type__c = 'encoding_format' AND e.format_id = r.format_id__c THEN 6
           END AS tier
    FROM encoding_versions e
    JOIN rules r ON e.format_id = r.format_id__c OR e.product_code = r.enc_product_code__c
                    OR e.advertiser = r.enc_advertiser__c
)
SELECT * FROM claims WHERE tier IS NOT NULL
