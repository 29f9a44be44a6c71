SELECT subscription, count(*) AS rows, count(DISTINCT message_id) AS messages,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM pulled_messages WHERE subscription NOT IN (SELECT subscription FROM subscriptions)
GROUP BY subscription
