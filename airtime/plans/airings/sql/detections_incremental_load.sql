WITH loaded AS (
    SELECT date_time::DATE AS segments_date, cost
    FROM detections WHERE date_time::DATE < DATE '2025-01-15'
    QUALIFY row_number() OVER (
        PARTITION BY occurrence_id ORDER BY date_time DESC, last_audit_id DESC) = 1
)
SELECT segments_date, count(*) AS airings, coalesce(sum(cost), 0)::DECIMAL(28,4) AS cost,
       if(segments_date < DATE '2024-11-01', 1, 2) AS run_no
FROM loaded GROUP BY segments_date
