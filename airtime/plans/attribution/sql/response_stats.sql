-- uses: sessions_around_airings, airing_overlap_flags
WITH pairs AS (
    SELECT p.*, unnest(['all', if(has_overlap, 'overlapping', 'isolated')]) AS cohort
    FROM sessions_around_airings p JOIN airing_overlap_flags USING (occurrence_id)
    WHERE calculated_source IS NOT NULL
)
SELECT sfdc_advertiser_id, calculated_source, cohort, count(*) AS pairs,
       avg(time_diff) AS mean_seconds, stddev_samp(time_diff) AS stddev_seconds
FROM pairs GROUP BY ALL
