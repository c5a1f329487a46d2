-- uses: airing_credit, airing_overlap_flags
SELECT occurrence_id, w.sfdc_advertiser_id, w.start_time, end_time, window_overlaps, has_overlap,
       coalesce(attributed_sessions, []) AS attributed_sessions,
       coalesce(total_credit, 0) AS total_credit
FROM airing_windows w
JOIN airing_overlap_flags USING (occurrence_id)
LEFT JOIN airing_credit USING (occurrence_id)
