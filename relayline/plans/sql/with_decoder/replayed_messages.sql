WITH m AS (SELECT subscription, message_id,
                  arg_min({'data': data}, (received_at, ack_id)).data AS data
           FROM pulled_messages
           WHERE publish_time >= TIMESTAMPTZ '2026-03-04 00:00:00+00' AND publish_time < TIMESTAMPTZ '2026-03-04 06:00:00+00'
           GROUP BY ALL)
SELECT 'projects/' || s.project || '/topics/' || s.relay_topic AS topic, repair_utf8(m.data) AS data,
       md5(repair_utf8(m.data)) AS payload_md5
FROM m JOIN subscriptions s USING (subscription)
WHERE s.relay_topic IS NOT NULL AND m.data IS NOT NULL
