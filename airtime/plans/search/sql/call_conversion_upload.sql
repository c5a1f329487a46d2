-- uses: managed_clicks, latest_calls
SELECT DISTINCT customer_id, gclid, call_id,
       coalesce(strftime(start_time_utc, '%Y-%m-%d %H:%M:%S+00:00'), '') AS conversion_date_time,
       1::DECIMAL(18,4) AS conversion_value, 'USD' AS currency_code
FROM managed_clicks JOIN latest_calls ON gclid = click_view_gclid
WHERE segments_date > DATE '2025-01-15' - 90 AND gclid <> '' AND duration >= 60
