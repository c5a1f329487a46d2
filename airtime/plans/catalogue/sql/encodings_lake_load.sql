-- uses: current_encodings, rule_claims, format_account_links
-- Every column but the run's audit id.
SELECT e.encoding_id, e.format_id, format_name, profile_name, sfdc_account_id,
       c.id AS sfdc_advertiser_id, isci, product_code, advertiser, ad_prod_campaign,
       length_in_seconds, list_min(aeis_ids) AS aeis_id, coalesce(clone_of, -11) AS clone_of,
       date_trunc('month', encoded_timestamp)::DATE AS segments_month,
       coalesce(nullif(attributes.media_type, 'None'), 'TV') AS segments_media,
       greatest(1, (e.format_id + 999) // 1000) AS format_id_group
FROM current_encodings e
LEFT JOIN formats USING (format_id)
LEFT JOIN format_account_links USING (format_id)
LEFT JOIN rule_claims c ON c.encoding_id = e.encoding_id AND c.last_audit_id = e.last_audit_id
                           AND c.account__c = sfdc_account_id
QUALIFY row_number() OVER (PARTITION BY e.encoding_id ORDER BY c.tier, c.id) = 1
