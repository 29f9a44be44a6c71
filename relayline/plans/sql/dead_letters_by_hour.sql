WITH letters AS (SELECT letter_id, any_value(dead_letter_topic) AS dead_letter_topic, any_value(source_topic) AS source_topic,
                        any_value(routed_at) AS routed_at
                 FROM dead_letters GROUP BY letter_id),
replays AS (SELECT DISTINCT letter_id, topic FROM dead_letter_replays WHERE result = 'ok')
SELECT l.dead_letter_topic, date_trunc('hour', l.routed_at) AS hour, count(*) AS routed, count(r.letter_id) AS replayed
FROM letters l LEFT JOIN replays r ON r.letter_id = l.letter_id AND r.topic = l.source_topic
GROUP BY ALL
