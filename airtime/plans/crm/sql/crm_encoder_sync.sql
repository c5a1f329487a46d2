WITH records (object_name, external_id, record_name, is_deleted, updated) AS (
    SELECT 'encoder_group', encoder_group_id, encoder_group_name, deleted,
           coalesce(last_updated, TIMESTAMPTZ '1990-01-01 00:00:00+00')
    FROM encoder_groups
    UNION ALL
    SELECT 'encoder', encoder_id, encoder_name, deleted,
           coalesce(last_updated, TIMESTAMPTZ '1990-01-01 00:00:00+00')
    FROM encoders
), copies AS (
    SELECT id, object_name,
           coalesce(last_updated__c, TIMESTAMPTZ '1990-01-01 00:00:00+00') AS copied,
           if(object_name = 'encoder', encoder_id__c, encoder_group_id__c) AS external_id
    FROM crm_extra_records
)
SELECT object_name, external_id, id AS crm_id, if(id IS NULL, 'insert', 'update') AS sync_action,
       record_name, is_deleted, strftime(updated, '%Y-%m-%d %H:%M:%S.%g') AS last_updated_text
FROM records LEFT JOIN copies USING (object_name, external_id)
WHERE id IS NULL OR copied < updated
