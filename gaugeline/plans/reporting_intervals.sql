-- Per device: gaps between consecutive distinct record times.
WITH t AS (SELECT DISTINCT "deviceId", record_ts FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL),
g AS (
  SELECT "deviceId", record_ts,
         (epoch_us(record_ts) - epoch_us(lag(record_ts) OVER (PARTITION BY "deviceId" ORDER BY record_ts))) / 1e6 AS gap
  FROM t
)
SELECT "deviceId", count(*) AS records, min(gap) AS min_gap_s, max(gap) AS max_gap_s, avg(gap) AS avg_gap_s
FROM g GROUP BY "deviceId"
