-- uses: encoding_versions
SELECT encoding_id, last_audit_id,
       COLUMNS(* EXCLUDE (encoding_id, last_audit_id, length_in_seconds)) AS "attributes_\0",
       length_in_seconds
FROM (SELECT encoding_id, last_audit_id, attributes.*, length_in_seconds FROM encoding_versions)
