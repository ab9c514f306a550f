-- Per exact topic: messages, null payloads, payload bytes, first and last arrival.
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       coalesce(sum(octet_length(payload)), 0) AS payload_bytes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM device_messages GROUP BY topic
