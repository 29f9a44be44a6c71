WITH d AS (SELECT DISTINCT ON (ack_id) ack_id, message_id, subscription, received_at FROM pulled_messages),
latest AS (SELECT subscription, message_id, max(received_at) AS latest FROM d GROUP BY ALL)
SELECT d.ack_id, d.message_id, d.subscription, d.received_at, latest.latest > d.received_at AS redelivered
FROM d JOIN latest USING (subscription, message_id)
WHERE d.ack_id NOT IN (SELECT ack_id FROM ack_events WHERE action = 'ack' AND result = 'ok')
