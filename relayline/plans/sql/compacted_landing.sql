SELECT message_id, ack_id, subscription, publish_time, received_at, delivery_attempt, ordering_key, attributes, data
FROM pulled_messages
