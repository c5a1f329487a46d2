-- uses: sessions_around_airings, airing_overlap_flags
WITH described AS (
    SELECT *, if(has_overlap, 'overlapping', 'isolated') AS cohort,
           if(calculated_source IN ('google-ppc', 'direct', 'other', 'bing', 'google-organic',
                                    'yahoo'), 'targeted', 'untargeted') AS targeting
    FROM sessions_around_airings JOIN airing_overlap_flags USING (occurrence_id)
), labelled AS (
    SELECT unnest(['source', 'cohort_source', 'cohort_targeting', 'ad_length']) AS breakdown,
           unnest([calculated_source, cohort || '/' || calculated_source,
                   cohort || '/' || targeting, ad_length::VARCHAR]) AS curve,
           least(floor(time_diff / 10) * 10, 590)::INT AS bin_start
    FROM described
), bins AS (
    SELECT breakdown, curve, count(*) AS curve_pairs, unnest(range(-600, 600, 10))::INT AS bin_start
    FROM labelled WHERE curve IS NOT NULL GROUP BY breakdown, curve
)
SELECT breakdown, curve, bin_start, count(l.curve) AS pairs,
       count(l.curve) / (10 * curve_pairs) AS density
FROM bins LEFT JOIN labelled l USING (breakdown, curve, bin_start)
GROUP BY breakdown, curve, bin_start, curve_pairs
