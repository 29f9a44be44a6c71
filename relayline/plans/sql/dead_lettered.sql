WITH p AS (SELECT pm.*, s.max_delivery_attempts AS m, s.dead_letter_topic
           FROM pulled_messages pm JOIN subscriptions s USING (subscription)
           WHERE s.max_delivery_attempts IS NOT NULL AND s.dead_letter_topic IS NOT NULL),
ok AS (SELECT DISTINCT ack_id FROM ack_events WHERE action = 'ack' AND result = 'ok'),
g AS (SELECT subscription, message_id, any_value(dead_letter_topic) AS dead_letter_topic, any_value(m) AS m,
             max(delivery_attempt) AS attempts,
             arg_min({'ack_id': ack_id, 'data': data, 'publish_time': publish_time}, (-delivery_attempt, ack_id)) AS l,
             count(*) FILTER (WHERE delivery_attempt <= m AND ack_id IN (SELECT ack_id FROM ok)) AS acked
      FROM p GROUP BY subscription, message_id)
SELECT subscription, message_id, dead_letter_topic, attempts, l.ack_id AS ack_id, l.data AS data,
       l.publish_time AS publish_time
FROM g WHERE attempts >= m AND acked = 0
