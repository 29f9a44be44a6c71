WITH e AS (SELECT s.relay_topic AS topic, md5(repair_utf8(p.data)) AS payload_md5, count(*) AS n,
                  min(p.publish_time) AS publish_time
           FROM pulled_messages p JOIN subscriptions s USING (subscription)
           WHERE p.data IS NOT NULL AND s.relay_topic IS NOT NULL GROUP BY ALL),
c AS (SELECT regexp_replace(topic, '^projects/[^/]*/topics/', '') AS topic, payload_md5,
             min(confirmed_at) AS confirmed FROM relay_receipts GROUP BY ALL),
l AS (SELECT e.topic, (epoch_us(c.confirmed) - epoch_us(e.publish_time)) / 1e6 AS s
      FROM e JOIN c USING (topic, payload_md5) WHERE e.n = 1)
SELECT topic, count(*) AS matched, quantile_cont(s, 0.5) AS p50_latency_s, quantile_cont(s, 0.99) AS p99_latency_s,
       max(s) AS max_latency_s
FROM l GROUP BY topic
