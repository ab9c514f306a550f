-- Per device: last record and device time, readings and distinct metrics.
SELECT "deviceId", max(record_ts) AS last_record_ts, max("timestamp") AS last_timestamp,
       count(*) AS readings, count(DISTINCT metric) AS metrics
FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL GROUP BY "deviceId"
