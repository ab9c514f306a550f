-- Distinct series with their device-metric label and reading count.
SELECT "deviceId", metric, "deviceId" || '-' || metric AS series_key, count(*) AS readings
FROM readings WHERE "deviceId" IS NOT NULL AND metric IS NOT NULL AND "timestamp" IS NOT NULL AND "value" IS NOT NULL GROUP BY "deviceId", metric
