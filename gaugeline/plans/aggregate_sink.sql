-- The update log written exactly once: each update (series, window, count) once.
SELECT DISTINCT ON ("deviceId", metric, window_start, "count")
       "deviceId", metric, window_start, "timestamp", "value", "count", "sum", record_ts, batch_id
FROM tier1_updates ORDER BY "deviceId", metric, window_start, "count"
