-- Every valid reading with its epoch-aligned 30 s window of record time.
SELECT "deviceId", metric, "value", record_ts, "partition", "offset", pos,
       record_ts - to_microseconds(epoch_us(record_ts) % 30000000) AS window_start,
       record_ts - to_microseconds(epoch_us(record_ts) % 30000000) + INTERVAL 30 SECOND AS window_end
FROM readings
WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
