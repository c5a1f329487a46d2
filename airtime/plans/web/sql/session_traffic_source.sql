-- uses: tracked_reports, session_landing_referrer
WITH visits AS (
    SELECT *, list_filter(
        ['facebook', 'meta', 'instagram', 'linkedin', 'twitter', 'tiktok', 'snapchat', 'pinterest',
         'reddit', 'tumblr', 'quora', 'google', 'bing', 'yahoo', 'duckduckgo', 'baidu', 'yandex',
         'ask', 'amazon', 'ebay', 'walmart', 'target', 'bestbuy', 'etsy', 'shopify', 'youtube',
         'vimeo', 'dailymotion', 'twitch'],
        lambda n: contains(base_domain, n || '.example'))[1] AS platform
    FROM session_landing_referrer JOIN tracked_reports USING (activity_session_id)
    WHERE place = 1
)
SELECT activity_session_id, tracking_type,
       CASE
           WHEN regexp_full_match(coalesce(referrer, ''), '[\t-\r\x85\pZ]*') THEN 'direct'
           WHEN tracking_type IN ('gclid', 'gad_source', 'gbraid', 'wbraid', 'dclid')
               THEN 'google-paid'
           WHEN tracking_type IN ('fbclid', 'fbc', 'fbp') THEN 'facebook-paid'
           WHEN tracking_type IN ('msclkid', 'msadid', 'mstokid') THEN 'microsoft-paid'
           WHEN tracking_type = 'ttduid' THEN 'thetradedesk-paid'
           WHEN tracking_type = 'bwid' THEN 'ott-paid'
           WHEN tracking_type = 'li_fat_id' THEN 'linkedin-paid'
           WHEN tracking_type = 'snapcid' THEN 'snapchat-paid'
           WHEN tracking_type = 'pinterest_sclcid' THEN 'pinterest-paid'
           WHEN tracking_type = 'twclid' THEN 'twitter-paid'
           WHEN tracking_type = 'ttclid' THEN 'tiktok-paid'
           WHEN platform IS NOT NULL AND tracking_type IS NOT NULL THEN platform || '-paid'
           WHEN platform IN ('google', 'bing', 'yahoo', 'duckduckgo', 'baidu', 'yandex', 'ask')
               THEN platform || '-organic'
           WHEN platform IS NOT NULL THEN platform
           WHEN url <> '' AND contains(url, base_domain) THEN 'direct'
           ELSE base_domain
       END AS activity_source
FROM visits
