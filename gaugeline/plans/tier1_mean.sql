-- Tier 1: mean per series and 30 s record-time window, stamped with the window end.
WITH w AS (
  SELECT *, record_ts - to_microseconds(epoch_us(record_ts) % 30000000) AS ws
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
)
SELECT "deviceId", metric, ws AS window_start, ws + INTERVAL 30 SECOND AS "timestamp",
       avg("value") AS "value", count(*) AS "count"
FROM w GROUP BY "deviceId", metric, ws
