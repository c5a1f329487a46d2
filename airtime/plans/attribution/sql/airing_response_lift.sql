-- uses: sessions_around_airings, airing_overlap_flags
SELECT w.sfdc_advertiser_id, broadcaster_id, count(DISTINCT occurrence_id) AS airings,
       count(*) FILTER (time_diff < 0) AS pairs_before,
       count(*) FILTER (time_diff BETWEEN 0 AND 599) AS pairs_after,
       (pairs_after - pairs_before) / airings AS lift_per_airing,
       pairs_after / nullif(pairs_before, 0) AS lift_ratio
FROM airing_windows w
JOIN airing_overlap_flags USING (occurrence_id)
LEFT JOIN sessions_around_airings USING (occurrence_id)
WHERE NOT has_overlap
GROUP BY w.sfdc_advertiser_id, broadcaster_id
