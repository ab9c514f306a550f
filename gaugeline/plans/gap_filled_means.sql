WITH means AS (
  SELECT deviceId, metric, time_bucket(INTERVAL 30 SECONDS, record_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
         avg(value) AS value, count(*) AS count
  FROM readings
  WHERE deviceId IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL),
grid AS (
  SELECT deviceId, metric, unnest(generate_series(min(window_start), max(window_start), INTERVAL 30 SECONDS)) AS window_start
  FROM means GROUP BY deviceId, metric)
SELECT g.deviceId, g.metric, g.window_start, g.window_start + INTERVAL 30 SECONDS AS "timestamp", m.value,
       CASE WHEN m.window_start = g.window_start THEN m.count ELSE 0 END AS count
FROM grid g ASOF JOIN means m ON g.deviceId = m.deviceId AND g.metric = m.metric AND g.window_start >= m.window_start
