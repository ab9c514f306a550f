-- 30 s means of readings, then unweighted 60 s means of those.
WITH t1 AS (
  SELECT "deviceId", metric, record_ts - to_microseconds(epoch_us(record_ts) % 30000000) AS ws,
         avg("value") AS "value"
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL GROUP BY ALL
), t2 AS (
  SELECT *, ws - to_microseconds(epoch_us(ws) % 60000000) AS os FROM t1
)
SELECT "deviceId", metric, os AS window_start, os + INTERVAL 60 SECOND AS "timestamp",
       avg("value") AS "value", count(*) AS windows
FROM t2 GROUP BY "deviceId", metric, os
