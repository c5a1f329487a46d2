SELECT * FROM phone_calls WHERE gclid <> 'None'
QUALIFY row_number() OVER (
    PARTITION BY gclid
    ORDER BY start_time_utc DESC NULLS LAST, call_id DESC, duration DESC NULLS LAST) = 1
