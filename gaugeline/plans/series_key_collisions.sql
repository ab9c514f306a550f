-- Series whose device-metric label is shared with another series.
WITH s AS (
  SELECT "deviceId", metric, "deviceId" || '-' || metric AS series_key, count(*) AS readings
  FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL GROUP BY "deviceId", metric
)
SELECT series_key, "deviceId", metric, readings FROM s
WHERE series_key IN (SELECT series_key FROM s GROUP BY series_key HAVING count(*) > 1)
