WITH s AS (SELECT subscription, octet_length(data) AS n FROM pulled_messages),
r AS (SELECT subscription, n, row_number() OVER (PARTITION BY subscription ORDER BY n) AS rk,
             count(n) OVER (PARTITION BY subscription) AS cnt FROM s WHERE n IS NOT NULL),
p AS (SELECT subscription, min(n) AS p99 FROM r WHERE rk >= ceil(0.99 * cnt) GROUP BY subscription)
SELECT s.subscription, count(*) AS rows, count(*) FILTER (WHERE n IS NULL) AS null_payloads,
       count(*) FILTER (WHERE n = 0) AS empty_payloads, sum(n)::BIGINT AS total_bytes, max(n) AS max_bytes,
       sum(n) / count(n) AS mean_bytes, max(p.p99) AS p99_bytes
FROM s LEFT JOIN p USING (subscription) GROUP BY s.subscription
