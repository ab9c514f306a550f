WITH means AS (
  SELECT deviceId, metric, time_bucket(INTERVAL 30 SECONDS, record_ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w, avg(value) AS value
  FROM readings
  WHERE deviceId IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND value IS NOT NULL
  GROUP BY ALL HAVING isfinite(avg(value)))
SELECT a.deviceId, a.metric AS metric_a, b.metric AS metric_b, count(*) AS windows,
       CASE WHEN max(a.value) - min(a.value) > 1e-12 * max(abs(a.value)) AND max(b.value) - min(b.value) > 1e-12 * max(abs(b.value))
            THEN corr(a.value, b.value) END AS correlation
FROM means a JOIN means b ON a.deviceId = b.deviceId AND a.w = b.w AND a.metric < b.metric
GROUP BY ALL
