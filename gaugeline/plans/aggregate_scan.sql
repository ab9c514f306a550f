-- The current row (highest count) of each series window in the update log.
SELECT DISTINCT ON ("deviceId", metric, window_start)
       "deviceId", metric, window_start, "timestamp", "value", "count", "sum", record_ts, batch_id
FROM tier1_updates ORDER BY "deviceId", metric, window_start, "count" DESC
