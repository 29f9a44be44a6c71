WITH e AS (SELECT subscription, ack_id, count(*) AS calls, max("at") AS last_at, min("at") AS first_at,
                  max(deadline_s) AS deadline
           FROM ack_events WHERE action = 'modack' AND result = 'ok' GROUP BY ALL),
o AS (SELECT ack_id, max("at") FILTER (WHERE result = 'ok') AS acked,
             count(*) FILTER (WHERE result = 'expired') AS expired
      FROM ack_events WHERE action = 'ack' GROUP BY ack_id)
SELECT e.subscription, CAST(e.first_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS extended,
       sum(calls)::BIGINT AS modacks, max(deadline) AS max_deadline_s,
       count(*) FILTER (WHERE o.acked > e.last_at) AS acked_after,
       count(*) FILTER (WHERE o.expired > 0) AS expired_after
FROM e LEFT JOIN o USING (ack_id) GROUP BY ALL
