-- uses: ip_location_transitions
SELECT ip_address, avg(stability_days) AS avg_stability_days,
       max(stability_days) AS max_stability_days, min(stability_days) AS min_stability_days,
       count(*) AS change_count
FROM ip_location_transitions WHERE has_changed GROUP BY ALL
