-- uses: managed_clicks, latest_calls, click_first_touch
SELECT DISTINCT click_view_gclid, customer_id, campaign_id, ad_group_id, segments_date,
       segments_ad_network_type, segments_click_type, segments_device,
       string_split(click_view_keyword, '~')[2] AS kw_criteria_id,
       string_split(click_view_ad_group_ad, '~')[2] AS ad_id,
       string_split(click_view_location_of_presence_city, '/')[2] AS city_id,
       click_session_id, call_id,
       coalesce(click_timestamp, start_time_utc) - INTERVAL 1 SECOND AS view_timestamp
FROM managed_clicks
LEFT JOIN click_first_touch t
    ON t.gclid = click_view_gclid AND click_date BETWEEN segments_date AND segments_date + 1
LEFT JOIN latest_calls c ON c.gclid = click_view_gclid
