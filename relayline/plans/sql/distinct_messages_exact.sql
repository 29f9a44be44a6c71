SELECT subscription, time_bucket(INTERVAL 1 HOUR, received_at) AS hour_start,
       count(DISTINCT message_id)::DOUBLE AS approx_messages, count(*) AS rows
FROM pulled_messages GROUP BY ALL
