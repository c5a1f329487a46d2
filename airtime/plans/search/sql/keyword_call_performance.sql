-- uses: ad_click_lake_load
SELECT customer_id, campaign_id, coalesce(kw_criteria_id, 'none') AS kw_criteria_id,
       count(*) AS click_count, count(click_session_id) AS landed_clicks,
       count(call_id) AS called_clicks,
       coalesce(sum(metrics_average_cpc), 0) / 1000000 AS estimated_cost,
       called_clicks / click_count AS call_rate,
       estimated_cost / nullif(called_clicks, 0) AS cost_per_call
FROM ad_click_lake_load GROUP BY 1, 2, 3
