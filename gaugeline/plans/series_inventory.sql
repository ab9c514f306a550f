-- Every series with counts and first/last record and device times.
SELECT "deviceId", metric, count(*) AS readings, count(*) FILTER (WHERE isnan("value")) AS nan_values,
       min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL GROUP BY "deviceId", metric
