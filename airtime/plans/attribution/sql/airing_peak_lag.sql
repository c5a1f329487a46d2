-- uses: sessions_around_airings
WITH samples AS (
    SELECT occurrence_id, ad_length, count(*) AS sessions, min(time_diff) AS lowest,
           min(time_diff) < max(time_diff) AS varies,
           stddev_samp(time_diff) * pow(count(*), -0.2) AS h
    FROM sessions_around_airings GROUP BY ALL
), grid AS (
    SELECT occurrence_id, h, -600 + unnest(range(1200)) * 1200 / 1199 AS x FROM samples WHERE varies
), densities AS (
    SELECT occurrence_id, x, sum(exp(-pow(x - time_diff, 2) / (2 * h * h))) AS density
    FROM grid JOIN sessions_around_airings USING (occurrence_id)
    GROUP BY occurrence_id, x
    QUALIFY density >= (1 - 1e-9) * max(density) OVER (PARTITION BY occurrence_id)
)
SELECT occurrence_id, ad_length, sessions, coalesce(min(x), min(lowest)) AS peak_lag
FROM samples LEFT JOIN densities USING (occurrence_id)
GROUP BY ALL
