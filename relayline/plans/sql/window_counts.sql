SELECT subscription, time_bucket(INTERVAL 1 MINUTE, publish_time) AS window_start,
       count(DISTINCT message_id) AS messages, count(DISTINCT ack_id) AS deliveries
FROM pulled_messages GROUP BY ALL
