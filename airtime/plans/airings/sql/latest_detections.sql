SELECT * FROM detections
QUALIFY row_number() OVER (
    PARTITION BY occurrence_id ORDER BY date_time DESC, last_audit_id DESC) = 1
