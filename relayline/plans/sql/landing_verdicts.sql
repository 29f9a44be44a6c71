SELECT p.ack_id, p.message_id, p.subscription,
       CASE WHEN p.data IS NULL THEN 'null_data'
            WHEN s.subscription IS NULL THEN 'unknown_subscription'
            WHEN s.relay_topic IS NULL THEN 'not_relayed' END AS reason
FROM pulled_messages p LEFT JOIN subscriptions s USING (subscription)
