-- uses: encoding_versions
SELECT * FROM encoding_versions
QUALIFY row_number() OVER (
    PARTITION BY encoding_id ORDER BY last_updated DESC NULLS FIRST, last_audit_id DESC) = 1
