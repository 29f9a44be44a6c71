WITH d AS (SELECT DISTINCT ON (ack_id) subscription, publish_time,
                  (epoch_us(received_at) - epoch_us(publish_time)) / 1e6 AS lag_s
           FROM pulled_messages),
r AS (SELECT subscription, time_bucket(INTERVAL 1 HOUR, publish_time) AS hour_start, lag_s,
             row_number() OVER (PARTITION BY subscription, time_bucket(INTERVAL 1 HOUR, publish_time) ORDER BY lag_s) AS rk,
             count(*) OVER (PARTITION BY subscription, time_bucket(INTERVAL 1 HOUR, publish_time)) AS n
      FROM d)
SELECT subscription, hour_start, max(n) AS deliveries,
       min(lag_s) FILTER (WHERE rk >= ceil(0.50 * n)) AS p50_lag_s,
       min(lag_s) FILTER (WHERE rk >= ceil(0.95 * n)) AS p95_lag_s,
       min(lag_s) FILTER (WHERE rk >= ceil(0.99 * n)) AS p99_lag_s
FROM r GROUP BY ALL
