WITH d AS (SELECT DISTINCT ON (ack_id) * FROM pulled_messages WHERE ordering_key <> ''),
k AS (SELECT ordering_key, count(*) AS deliveries, count(DISTINCT (subscription, message_id)) AS messages
      FROM d GROUP BY ordering_key)
SELECT CAST(row_number() OVER (ORDER BY deliveries DESC, ordering_key) AS INTEGER) AS rank, ordering_key,
       deliveries, messages, deliveries / (SELECT count(*) FROM d) AS share
FROM k QUALIFY rank <= 20
