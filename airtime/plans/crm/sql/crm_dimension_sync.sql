WITH offered (format_id, object_name, external_id, record_name, is_deleted, updated) AS (
    SELECT format_id, 'format', format_id, format_name, format_deleted, format_last_updated
    FROM formats
    UNION ALL
    SELECT format_id, 'customer', customer_id, customer_name, customer_deleted,
           customer_last_updated
    FROM formats
    UNION ALL
    SELECT format_id, 'profile', profile_id, profile_name, profile_deleted, profile_last_updated
    FROM formats
), records AS (
    SELECT * REPLACE (coalesce(updated, TIMESTAMPTZ '1990-01-01 00:00:00+00') AS updated)
    FROM offered WHERE external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_name, external_id ORDER BY format_id) = 1
), copies AS (
    SELECT id, object_name,
           coalesce(last_updated__c, TIMESTAMPTZ '1990-01-01 00:00:00+00') AS copied,
           CASE object_name WHEN 'format' THEN format_id__c WHEN 'customer' THEN customer_id__c
                            WHEN 'profile' THEN profile_id__c END AS external_id
    FROM crm_records
)
SELECT object_name, external_id, id AS crm_id, if(id IS NULL, 'insert', 'update') AS sync_action,
       record_name, is_deleted, strftime(updated, '%Y-%m-%d %H:%M:%S.%g') AS last_updated_text
FROM records LEFT JOIN copies USING (object_name, external_id)
WHERE id IS NULL OR copied < updated
