-- uses: airing_rivals
SELECT a.occurrence_id, sfdc_advertiser_id, start_time, count(gap) > 0 AS window_overlaps,
       count(*) FILTER (gap > 0 AND gap < 300) > 0 AS has_overlap
FROM airing_windows a
LEFT JOIN airing_rivals r ON r.occurrence_id = a.occurrence_id AND rival_is_national
WHERE is_national
GROUP BY ALL
