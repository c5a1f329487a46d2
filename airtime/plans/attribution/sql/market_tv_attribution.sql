-- uses: airing_credit, airing_rivals
SELECT occurrence_id, sfdc_advertiser_id, start_time, end_time,
       occurrence_id IN (SELECT occurrence_id FROM airing_rivals) AS window_overlaps,
       occurrence_id IN (SELECT occurrence_id FROM airing_rivals WHERE gap > 0 AND gap < 300)
           AS has_overlap,
       coalesce(attributed_sessions, []) AS attributed_sessions,
       coalesce(total_credit, 0) AS total_credit
FROM airing_windows LEFT JOIN airing_credit USING (occurrence_id)
