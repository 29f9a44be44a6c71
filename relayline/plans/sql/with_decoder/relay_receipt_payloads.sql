SELECT s.relay_topic AS topic, md5(repair_utf8(p.data)) AS payload_md5
FROM pulled_messages p JOIN subscriptions s USING (subscription)
WHERE p.data IS NOT NULL AND s.relay_topic IS NOT NULL
