-- Runs of empty 30 s windows between a series' first and last reporting window.
WITH w AS (
  SELECT DISTINCT "deviceId", metric, record_ts - to_microseconds(epoch_us(record_ts) % 30000000) AS ws
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL
), l AS (
  SELECT *, lag(ws) OVER (PARTITION BY "deviceId", metric ORDER BY ws) AS prev FROM w
)
SELECT "deviceId", metric, prev + INTERVAL 30 SECOND AS gap_start, ws AS gap_end,
       (epoch_us(ws) - epoch_us(prev)) // 30000000 - 1 AS missing_windows
FROM l WHERE prev IS NOT NULL AND (epoch_us(ws) - epoch_us(prev)) // 30000000 > 1
