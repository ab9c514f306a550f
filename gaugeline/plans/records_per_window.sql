-- Raw records, null payloads and payload bytes per 30 s window of record time.
WITH w AS (SELECT *, record_ts - to_microseconds(epoch_us(record_ts) % 30000000) AS ws FROM metric_records)
SELECT ws AS window_start, ws + INTERVAL 30 SECOND AS "timestamp", count(*) AS records,
       count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       coalesce(sum(octet_length(encode(payload))), 0) AS payload_bytes
FROM w GROUP BY ws
