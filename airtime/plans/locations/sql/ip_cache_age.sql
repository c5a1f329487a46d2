-- uses: ip_stability_report
SELECT count(*) AS addresses, coalesce(sum(change_count), 0)::BIGINT AS changes,
       avg(r.avg_stability_days) AS avg_stability_days,
       max(r.max_stability_days) AS max_stability_days,
       min(r.min_stability_days) AS min_stability_days,
       floor(round(0.8 * avg(r.avg_stability_days), 9))::BIGINT AS recommended_cache_days
FROM ip_stability_report r
