SELECT ack_id, message_id, subscription, count(*) AS copies
FROM pulled_messages
GROUP BY message_id, ack_id, subscription, publish_time, received_at, delivery_attempt, ordering_key,
         attributes, data
HAVING count(*) > 1
