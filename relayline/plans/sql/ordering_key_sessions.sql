WITH m AS (SELECT DISTINCT subscription, message_id, ordering_key, publish_time
           FROM pulled_messages WHERE ordering_key <> ''),
g AS (SELECT *, CASE WHEN lag(publish_time) OVER w IS NULL
                       OR publish_time - lag(publish_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM m WINDOW w AS (PARTITION BY subscription, ordering_key ORDER BY publish_time, message_id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY subscription, ordering_key ORDER BY publish_time, message_id
                               ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT subscription, ordering_key, min(publish_time) AS session_start,
       max(publish_time) + INTERVAL 30 MINUTE AS session_end, count(*) AS messages
FROM s GROUP BY subscription, ordering_key, sid
