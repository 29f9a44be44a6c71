WITH m AS (SELECT p.subscription, p.ordering_key, p.message_id, min(p.publish_time) AS pt, min(p.received_at) AS fr
           FROM pulled_messages p JOIN subscriptions s ON s.subscription = p.subscription AND s.ordering_enabled
           WHERE p.ordering_key <> '' GROUP BY ALL),
o AS (SELECT *, lag(pt) OVER (PARTITION BY subscription, ordering_key ORDER BY fr, message_id) AS prev FROM m)
SELECT subscription, ordering_key, count(*) AS messages, count(*) FILTER (WHERE pt < prev) AS violations
FROM o GROUP BY ALL HAVING count(*) FILTER (WHERE pt < prev) > 0
