WITH cuts AS (SELECT TIMESTAMPTZ '2026-03-02 01:00:00+00' + INTERVAL (h) HOUR AS t FROM range(168) r(h)),
firsts AS (SELECT ack_id, min("at") AS "at" FROM ack_events WHERE action = 'ack' AND result = 'ok' GROUP BY ack_id),
m AS (SELECT p.subscription, p.message_id, min(p.publish_time) AS pt, min(f."at") AS acked
      FROM pulled_messages p LEFT JOIN firsts f USING (ack_id) GROUP BY ALL),
subs AS (SELECT DISTINCT subscription FROM pulled_messages),
b AS (SELECT s.subscription, c.t,
             count(m.message_id) AS backlog, min(m.pt) AS oldest
      FROM subs s CROSS JOIN cuts c
      LEFT JOIN m ON m.subscription = s.subscription AND m.pt <= c.t AND (m.acked IS NULL OR m.acked > c.t)
      GROUP BY ALL)
SELECT subscription, t AS cut_time, backlog, oldest AS oldest_publish_time,
       CAST(floor((epoch_us(t) - epoch_us(oldest)) / 1e6) AS BIGINT) AS oldest_age_s
FROM b
