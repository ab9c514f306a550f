-- Per partition: valid readings and the late ones (30 s windows, 30 s grace).
WITH v AS (
  SELECT *, record_ts - to_microseconds(epoch_us(record_ts) % 30000000) + INTERVAL 30 SECOND AS we,
         max(record_ts) OVER (PARTITION BY "partition" ORDER BY "offset"
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
)
SELECT "partition", count(*) AS readings,
       count(*) FILTER (WHERE we <= s - INTERVAL 30 SECOND) AS late
FROM v GROUP BY "partition"
