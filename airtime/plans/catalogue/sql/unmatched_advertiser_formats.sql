-- uses: advertiser_match, format_account_links
SELECT format_id, format_name, sfdc_account_id, sfdc_account_name,
       count(*) AS unmatched_encodings, min(encoding_id) AS first_encoding_id
FROM advertiser_match
LEFT JOIN formats USING (format_id)
LEFT JOIN format_account_links USING (format_id)
WHERE sfdc_advertiser_id IS NULL AND format_id IS NOT NULL
GROUP BY ALL
