-- Hourly means with 90 s grace: drop a reading when its window end <= stream time - 90 s.
WITH v AS (
  SELECT *, record_ts - to_microseconds(epoch_us(record_ts) % 3600000000) AS ws,
         max(record_ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
)
SELECT "deviceId", metric, ws AS window_start, ws + INTERVAL 1 HOUR AS "timestamp",
       avg("value") AS "value", count(*) AS "count"
FROM v WHERE NOT (ws + INTERVAL 1 HOUR <= s - INTERVAL 90 SECOND)
GROUP BY "deviceId", metric, ws
