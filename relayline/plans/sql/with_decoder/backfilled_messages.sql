SELECT 'projects/' || s.project || '/topics/' || s.relay_topic AS topic, repair_utf8(p.data) AS data,
       md5(repair_utf8(p.data)) AS payload_md5, p.publish_time
FROM pulled_messages p JOIN subscriptions s USING (subscription)
WHERE p.data IS NOT NULL AND s.relay_topic IS NOT NULL
