-- Messages (topic and payload bytes) delivered at least twice.
SELECT topic, payload, count(*) AS deliveries, min(received_at) AS first_received, max(received_at) AS last_received
FROM device_messages WHERE payload IS NOT NULL GROUP BY topic, payload HAVING count(*) >= 2
