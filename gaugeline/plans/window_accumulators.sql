-- Count, sum and latest device second per series and 30 s record-time window.
WITH w AS (
  SELECT *, record_ts - to_microseconds(epoch_us(record_ts) % 30000000) AS ws
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
)
SELECT "deviceId", metric, ws AS window_start, ws + INTERVAL 30 SECOND AS window_end,
       count(*) AS "count", sum("value") AS "sum",
       max("timestamp") - to_microseconds(epoch_us(max("timestamp")) % 1000000) AS max_ts
FROM w GROUP BY ALL
