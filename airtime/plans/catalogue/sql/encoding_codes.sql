-- uses: encoding_versions
SELECT encoding_id, last_audit_id, product_code, isci, advertiser, ad_prod_campaign
FROM encoding_versions
