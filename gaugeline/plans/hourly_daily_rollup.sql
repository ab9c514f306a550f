-- Hourly means (90 s grace) rolled up into unweighted UTC-day means.
WITH v AS (
  SELECT *, record_ts - to_microseconds(epoch_us(record_ts) % 3600000000) AS ws,
         max(record_ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
), h AS (
  SELECT "deviceId", metric, ws, avg("value") AS "value"
  FROM v WHERE NOT (ws + INTERVAL 1 HOUR <= s - INTERVAL 90 SECOND)
  GROUP BY "deviceId", metric, ws
), d AS (
  SELECT *, ws - to_microseconds(epoch_us(ws) % 86400000000) AS ds FROM h
)
SELECT "deviceId", metric, ds AS window_start, ds + INTERVAL 1 DAY AS "timestamp",
       avg("value") AS "value", count(*) AS hours
FROM d GROUP BY "deviceId", metric, ds
