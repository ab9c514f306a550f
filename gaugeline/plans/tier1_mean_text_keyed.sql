-- Tier 1 grouped by the joined device-metric text.
WITH w AS (
  SELECT "deviceId" || '-' || metric AS series_key, "value",
         record_ts - to_microseconds(epoch_us(record_ts) % 30000000) AS ws
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
)
SELECT series_key, ws AS window_start, ws + INTERVAL 30 SECOND AS "timestamp",
       avg("value") AS "value", count(*) AS "count"
FROM w GROUP BY series_key, ws
