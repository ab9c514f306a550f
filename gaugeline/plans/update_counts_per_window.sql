-- Distinct published revisions against the final count, per series window.
SELECT "deviceId", metric, window_start, count(DISTINCT "count") AS updates, max("count") AS final_count,
       max("count") - count(DISTINCT "count") AS unpublished,
       min(record_ts) AS first_update, max(record_ts) AS last_update
FROM tier1_updates GROUP BY "deviceId", metric, window_start
