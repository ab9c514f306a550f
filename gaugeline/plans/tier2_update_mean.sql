-- Mean of every update of one tier-1 window, per 60 s window of update time.
WITH o AS (SELECT *, record_ts - to_microseconds(epoch_us(record_ts) % 60000000) AS os FROM tier1_updates)
SELECT "deviceId", metric, window_start AS tier1_start, os AS window_start,
       os + INTERVAL 60 SECOND AS "timestamp", avg("value") AS "value", count(*) AS updates
FROM o GROUP BY "deviceId", metric, window_start, os
