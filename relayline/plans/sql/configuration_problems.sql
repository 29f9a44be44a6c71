SELECT s.subscription, 'unknown_source_topic' AS problem FROM subscriptions s
WHERE s.topic NOT IN (SELECT topic FROM topics)
UNION
SELECT s.subscription, 'unknown_relay_topic' FROM subscriptions s
WHERE s.relay_topic IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM topics t WHERE t.project = s.project AND t.topic_id = s.relay_topic)
UNION
SELECT s.subscription, 'relay_topic_not_output' FROM subscriptions s
WHERE EXISTS (SELECT 1 FROM topics t WHERE t.project = s.project AND t.topic_id = s.relay_topic AND t.role <> 'output')
UNION
SELECT s.subscription, 'unknown_dead_letter_topic' FROM subscriptions s
WHERE s.dead_letter_topic IS NOT NULL AND s.dead_letter_topic NOT IN (SELECT topic FROM topics)
UNION
SELECT s.subscription, 'dead_letter_role' FROM subscriptions s JOIN topics t ON t.topic = s.dead_letter_topic
WHERE t.role <> 'dead_letter'
UNION
SELECT subscription, 'half_dead_letter_policy' FROM subscriptions
WHERE (max_delivery_attempts IS NULL) <> (dead_letter_topic IS NULL)
