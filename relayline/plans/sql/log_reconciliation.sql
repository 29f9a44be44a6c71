WITH m AS (SELECT
  regexp_extract(line, '^(\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) .*TOPIC_ID: ([^, ]+), Send Confirmed Timestamp: (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}), MESSAGE_ID_IN_OUTPUT_TOPIC: (\d+)$', ['t', 'topic', 's', 'n']) AS g
  FROM relay_log),
p AS (SELECT g.topic AS topic, g.n AS n, strptime(g.t, '%y/%m/%d %H:%M:%S') AS log_time,
             strptime(g.s, '%Y-%m-%d %H:%M:%S.%g') AS stated FROM m WHERE g.topic <> ''),
c AS (SELECT topic, n, CASE WHEN stated - log_time >= INTERVAL 4 HOUR THEN stated - INTERVAL 8 HOUR ELSE stated END AS "at"
      FROM p),
logged AS (SELECT topic, CAST("at" AS DATE) AS day, count(DISTINCT n) AS logged FROM c GROUP BY ALL),
expected AS (SELECT s.relay_topic AS topic, CAST(p.received_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS expected
             FROM pulled_messages p JOIN subscriptions s USING (subscription)
             WHERE p.data IS NOT NULL AND s.relay_topic IN (SELECT topic FROM c) GROUP BY ALL)
SELECT topic, day, coalesce(expected, 0) AS expected, coalesce(logged, 0) AS logged,
       coalesce(expected, 0) - coalesce(logged, 0) AS difference
FROM expected FULL JOIN logged USING (topic, day)
WHERE coalesce(expected, 0) <> 0 OR coalesce(logged, 0) <> 0
