SELECT p.ack_id, p.subscription, p.publish_time
FROM pulled_messages p
LEFT JOIN subscriptions s USING (subscription)
LEFT JOIN topics t ON t.topic = s.topic
WHERE t.retention_hours IS NULL
   OR NOT (p.publish_time < TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL (t.retention_hours) HOUR)
