-- uses: advertiser_match
SELECT r.match_type__c AS match_type, count(DISTINCT r.id) AS rules,
       (SELECT count(*) FROM crm_records WHERE object_name = 'advertiser') AS total_rules,
       count(DISTINCT m.sfdc_advertiser_id) AS winning_rules, count(m.encoding_id) AS encodings_won
FROM crm_records r LEFT JOIN advertiser_match m ON m.sfdc_advertiser_id = r.id
WHERE r.object_name = 'advertiser'
GROUP BY r.match_type__c
