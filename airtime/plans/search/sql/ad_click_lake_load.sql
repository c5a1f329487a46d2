-- uses: click_session_call_match
WITH keywords AS (
    SELECT *, ad_group_criterion_criterion_id AS kw_criteria_id
    FROM ad_reports WHERE report_type = 'keyword'
), queries AS (
    SELECT *, string_split(segments_keyword_ad_group_criterion, '~')[2] AS kw_criteria_id
    FROM ad_reports WHERE report_type = 'query'
), combined AS (
    SELECT c.click_view_gclid, customer_id, campaign_id, ad_group_id, segments_date,
           kw_criteria_id, ad_id, click_session_id, call_id, q.search_term, view_timestamp,
           k.metrics_active_view_impressions,
           if(isnan(k.metrics_average_cpc), NULL, k.metrics_average_cpc) AS metrics_average_cpc,
           if(isnan(k.metrics_ctr), NULL, k.metrics_ctr) AS metrics_ctr,
           q.metrics_impressions AS query_impressions
    FROM click_session_call_match c
    LEFT JOIN keywords k USING (
        customer_id, campaign_id, ad_group_id, segments_date, kw_criteria_id,
        segments_ad_network_type, segments_device, segments_click_type)
    LEFT JOIN queries q USING (
        customer_id, campaign_id, ad_group_id, segments_date, kw_criteria_id,
        segments_ad_network_type, segments_device)
    WHERE c.click_view_gclid IS NOT NULL
)
SELECT * FROM combined
QUALIFY row_number() OVER (
    PARTITION BY click_view_gclid
    ORDER BY view_timestamp DESC, metrics_active_view_impressions DESC, metrics_average_cpc DESC,
             metrics_ctr DESC, query_impressions DESC, customer_id DESC, campaign_id DESC,
             ad_group_id DESC, segments_date DESC, kw_criteria_id DESC, ad_id DESC,
             click_session_id DESC, call_id DESC, search_term DESC) = 1
