WITH judged AS (
    SELECT *, CASE object_name WHEN 'customer' THEN customer_id__c IS NULL
                               WHEN 'profile' THEN profile_id__c IS NULL
                               WHEN 'format' THEN format_id__c IS NULL ELSE false END AS is_orphan
    FROM crm_records
)
SELECT object_name, count(*) FILTER (is_orphan) AS deleted_rows,
       count(*) FILTER (NOT is_orphan) AS remaining_rows,
       coalesce(max(last_updated__c) FILTER (NOT is_orphan), TIMESTAMPTZ '1990-01-01 00:00:00+00')
           AS high_water_mark
FROM judged GROUP BY object_name
