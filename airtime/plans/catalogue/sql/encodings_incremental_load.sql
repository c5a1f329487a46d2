WITH usable AS (
    SELECT *, last_updated > TIMESTAMPTZ '2024-12-01 00:00:00+00' AS is_later
    FROM encodings WHERE status = 'encoded' AND format_id <> 0
), first_run AS (
    SELECT * FROM usable WHERE NOT is_later
), taken AS (
    SELECT *, 1 AS run_no, 'kept' AS load_action FROM first_run
    UNION ALL
    SELECT *, 2, if(encoding_id IN (SELECT encoding_id FROM first_run), 'updated', 'inserted')
    FROM usable
    WHERE encoded_timestamp IS NOT NULL
      AND (is_later OR encoding_id NOT IN (SELECT encoding_id FROM first_run))
)
SELECT encoding_id, format_id, last_updated, last_audit_id, load_action
FROM taken
QUALIFY row_number() OVER (
    PARTITION BY encoding_id
    ORDER BY run_no DESC, last_updated DESC NULLS FIRST, last_audit_id DESC) = 1
