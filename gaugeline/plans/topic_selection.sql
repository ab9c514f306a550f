-- Landed messages on exactly the subscribed topic.
SELECT topic, payload, received_at FROM device_messages WHERE topic = 'topics/metrics'
