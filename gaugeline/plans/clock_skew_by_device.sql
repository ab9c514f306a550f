-- Per device: lag of record time behind device time, and distinct device timestamps.
SELECT "deviceId", count(*) AS readings,
       min((epoch_us(record_ts) - epoch_us("timestamp")) / 1e6) AS min_lag_s,
       max((epoch_us(record_ts) - epoch_us("timestamp")) / 1e6) AS max_lag_s,
       avg((epoch_us(record_ts) - epoch_us("timestamp")) / 1e6) AS avg_lag_s,
       count(DISTINCT "timestamp") AS distinct_timestamps
FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL GROUP BY "deviceId"
