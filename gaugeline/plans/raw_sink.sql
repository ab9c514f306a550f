-- The raw log as appended to a new log folder and read back.
SELECT "key", payload, record_ts, "partition", "offset" FROM metric_records
