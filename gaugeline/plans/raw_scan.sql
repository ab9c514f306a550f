-- The raw log in the raw record shape.
SELECT "key", payload, record_ts, "partition", "offset" FROM metric_records
