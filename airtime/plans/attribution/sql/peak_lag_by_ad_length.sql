-- uses: airing_peak_lag
WITH lengths AS (
    SELECT ad_length, count(*) AS airings, avg(peak_lag) AS mean_lag,
           stddev_samp(peak_lag) AS stddev_lag,
           if(min(peak_lag) = max(peak_lag), 0.5, 0) AS margin, min(peak_lag) - margin AS lo,
           (max(peak_lag) + margin - lo) / 30 AS width
    FROM airing_peak_lag GROUP BY ad_length
), bins AS (
    SELECT *, unnest(range(30))::INT AS bin_no FROM lengths
)
SELECT ad_length, bin_no,
       count(*) FILTER (least(floor((peak_lag - lo) / width + 1e-9), 29) = bin_no) AS bin_airings,
       bin_airings / (airings * width) AS density, airings, mean_lag, stddev_lag
FROM bins JOIN airing_peak_lag USING (ad_length)
GROUP BY ad_length, bin_no, airings, width, mean_lag, stddev_lag
