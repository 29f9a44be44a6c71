WITH letters AS (SELECT letter_id, any_value(source_topic) AS topic, any_value(data) AS data
                 FROM dead_letters GROUP BY letter_id)
SELECT letter_id, topic, md5(data) AS payload_md5
FROM letters l
WHERE topic IS NOT NULL AND data IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dead_letter_replays r
                  WHERE r.result = 'ok' AND r.letter_id = l.letter_id AND r.topic = l.topic)
