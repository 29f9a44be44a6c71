WITH d AS (SELECT DISTINCT ON (ack_id) ack_id, subscription, received_at FROM pulled_messages),
a AS (SELECT ack_id, min("at") AS "at" FROM ack_events WHERE action = 'ack' AND result = 'ok' GROUP BY ack_id),
l AS (SELECT d.subscription, (epoch_us(a."at") - epoch_us(d.received_at)) / 1e6 AS s FROM d JOIN a USING (ack_id))
SELECT l.subscription, count(*) AS acked, avg(s) AS mean_latency_s,
       quantile_cont(s, 0.5) AS p50_latency_s, quantile_cont(s, 0.99) AS p99_latency_s, max(s) AS max_latency_s,
       CASE WHEN max(sub.ack_deadline_s) IS NULL THEN NULL
            ELSE count(*) FILTER (WHERE s > sub.ack_deadline_s) END AS over_deadline
FROM l LEFT JOIN subscriptions sub USING (subscription)
GROUP BY l.subscription
