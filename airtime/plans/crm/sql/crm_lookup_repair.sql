WITH unset (crm_id, parent_object, wanted) AS (
    SELECT id, 'customer', customer_id__c FROM crm_records
    WHERE object_name = 'format' AND customer__c IS NULL
    UNION ALL
    SELECT id, 'profile', profile_id__c FROM crm_records
    WHERE object_name = 'format' AND profile__c IS NULL
)
SELECT crm_id, parent_object, count(id) AS candidates,
       CASE count(id) WHEN 0 THEN 'missing' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS outcome,
       if(count(id) = 1, min(id), NULL) AS parent_id
FROM unset
LEFT JOIN crm_records ON object_name = parent_object
                         AND wanted = if(object_name = 'customer', customer_id__c, profile_id__c)
GROUP BY crm_id, parent_object
