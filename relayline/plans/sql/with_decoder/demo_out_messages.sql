SELECT 'projects/demo/topics/out' AS topic, repair_utf8(data) AS data FROM pulled_messages
