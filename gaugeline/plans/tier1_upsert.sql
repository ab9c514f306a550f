-- The current tier-1 table after merging every update: highest count per series window.
SELECT DISTINCT ON ("deviceId", metric, window_start)
       "deviceId", metric, window_start, "timestamp", "value", "count", "sum", record_ts, batch_id
FROM tier1_updates ORDER BY "deviceId", metric, window_start, "count" DESC
