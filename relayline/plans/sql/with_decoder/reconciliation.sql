WITH r AS (SELECT regexp_replace(topic, '^projects/[^/]*/topics/', '') AS topic, payload_md5, output_message_id
           FROM relay_receipts),
e AS (SELECT s.relay_topic AS topic, md5(repair_utf8(p.data)) AS payload_md5, count(*) AS expected
      FROM pulled_messages p JOIN subscriptions s USING (subscription)
      WHERE p.data IS NOT NULL AND s.relay_topic IN (SELECT topic FROM r) GROUP BY ALL),
c AS (SELECT topic, payload_md5, count(DISTINCT output_message_id) AS recorded FROM r GROUP BY ALL)
SELECT topic, payload_md5, coalesce(expected, 0) AS expected, coalesce(recorded, 0) AS recorded,
       CASE WHEN coalesce(recorded, 0) < coalesce(expected, 0) THEN 'missing' ELSE 'surplus' END AS status
FROM e FULL JOIN c USING (topic, payload_md5)
WHERE coalesce(expected, 0) <> coalesce(recorded, 0)
