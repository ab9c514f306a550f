-- Each series' latest window with its current mean.
SELECT DISTINCT ON ("deviceId", metric) "deviceId", metric, window_start, "timestamp", "value", "count"
FROM tier1_updates ORDER BY "deviceId", metric, window_start DESC, "count" DESC
