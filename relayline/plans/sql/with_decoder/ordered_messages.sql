WITH first AS (SELECT subscription, message_id,
                      arg_min({'data': data, 'publish_time': publish_time, 'ordering_key': ordering_key}, (received_at, ack_id)) AS m
               FROM pulled_messages GROUP BY subscription, message_id)
SELECT f.subscription, message_id, 'projects/' || s.project || '/topics/' || s.relay_topic AS topic, m.ordering_key AS ordering_key,
       CASE WHEN m.ordering_key <> '' THEN row_number() OVER (PARTITION BY f.subscription, m.ordering_key ORDER BY m.publish_time, message_id) END AS position,
       md5(repair_utf8(m.data)) AS payload_md5
FROM first f JOIN subscriptions s ON s.subscription = f.subscription
WHERE s.ordering_enabled AND s.relay_topic IS NOT NULL AND m.data IS NOT NULL
