-- uses: encoding_versions
SELECT * FROM encoding_versions
WHERE status = 'encoded' AND format_id <> 0
QUALIFY row_number() OVER (
    PARTITION BY encoding_id ORDER BY last_updated DESC NULLS FIRST, last_audit_id DESC) = 1
