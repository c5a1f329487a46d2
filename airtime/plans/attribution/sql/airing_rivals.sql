-- uses: airing_windows
-- Each airing with every other one of its advertiser that shares viewers with it and starts
-- inside its window.
SELECT a.occurrence_id, b.occurrence_id AS rival_id, b.is_national AS rival_is_national,
       date_diff('second', a.start_time, b.start_time) AS gap
FROM airing_windows a JOIN airing_windows b USING (sfdc_advertiser_id)
WHERE a.occurrence_id <> b.occurrence_id AND b.start_time >= a.start_time
  AND b.start_time < a.end_time AND (a.is_national OR b.is_national OR a.market_id = b.market_id)
