WITH dated AS (
    SELECT * EXCLUDE (encoded_timestamp, detection_end_date, last_updated),
           coalesce(
               date_trunc('second',
                          COLUMNS(['encoded_timestamp', 'detection_end_date', 'last_updated'])),
               TIMESTAMPTZ '1971-01-01 00:00:00+00') AS "\0"
    FROM (SELECT DISTINCT * FROM encodings)
)
SELECT encoding_id, last_audit_id, coalesce(format_id, -1) AS format_id,
       coalesce(encoder_group_id, -1) AS encoder_group_id, coalesce(encoder_id, -1) AS encoder_id,
       coalesce(clone_of, 0) AS clone_of, lower(coalesce(status, '')) AS status, encoded_timestamp,
       epoch(encoded_timestamp)::BIGINT AS encoded_timestamp_epoch, detection_end_date, last_updated
FROM dated
