-- Readings that 30 s windows with 30 s grace drop, with the stream time that closed their window.
WITH v AS (
  SELECT *, record_ts - to_microseconds(epoch_us(record_ts) % 30000000) + INTERVAL 30 SECOND AS we,
         max(record_ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
)
SELECT "partition", "offset", pos, "deviceId", metric, record_ts, we AS window_end, s AS stream_time
FROM v WHERE we <= s - INTERVAL 30 SECOND
