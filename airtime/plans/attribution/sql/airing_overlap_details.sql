-- uses: airing_rivals
SELECT a.occurrence_id, sfdc_advertiser_id, count(gap) AS overlap_count,
       coalesce(list({overlap_id: rival_id, overlap_gap: gap / 60} ORDER BY gap, rival_id)
                FILTER (gap IS NOT NULL), []) AS overlap_details
FROM airing_windows a
LEFT JOIN airing_rivals r ON r.occurrence_id = a.occurrence_id AND rival_is_national
WHERE is_national
GROUP BY ALL
