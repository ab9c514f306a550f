-- The revised 30 s window mean after each reading.
WITH w AS (
  SELECT *, record_ts - to_microseconds(epoch_us(record_ts) % 30000000) AS ws
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
)
SELECT "deviceId", metric, ws AS window_start,
       row_number() OVER o AS "count",
       avg("value") OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS "value",
       record_ts, "partition", "offset", pos
FROM w
WINDOW o AS (PARTITION BY "deviceId", metric, ws ORDER BY record_ts, "partition", "offset", pos)
