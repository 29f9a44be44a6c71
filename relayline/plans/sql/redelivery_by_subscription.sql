WITH m AS (SELECT subscription, message_id, count(DISTINCT ack_id) AS acks, max(delivery_attempt) AS att
           FROM pulled_messages GROUP BY ALL)
SELECT subscription, sum(acks)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (WHERE acks > 1) AS redelivered, sum(acks)::BIGINT - count(*) AS extra_deliveries,
       max(att) AS max_attempt, (count(*) FILTER (WHERE acks > 1)) / count(*) AS redelivered_share
FROM m GROUP BY subscription
