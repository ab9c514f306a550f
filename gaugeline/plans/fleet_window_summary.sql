WITH means AS (
  SELECT deviceId, metric, time_bucket(INTERVAL 30 SECONDS, record_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start, avg(value) AS value
  FROM readings
  WHERE deviceId IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL)
SELECT metric, window_start, window_start + INTERVAL 30 SECONDS AS "timestamp", count(*) AS devices, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value, first(deviceId ORDER BY value DESC, deviceId) AS top_device
FROM means WHERE NOT isnan(value) GROUP BY metric, window_start
