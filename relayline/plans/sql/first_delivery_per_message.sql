WITH k AS (SELECT subscription, message_id,
                  arg_min({'ack_id': ack_id, 'publish_time': publish_time, 'data': data}, (received_at, ack_id)) AS f,
                  min(received_at) AS received_at, max(received_at) AS last_received_at,
                  count(DISTINCT ack_id) AS deliveries
           FROM pulled_messages GROUP BY ALL)
SELECT subscription, message_id, f.ack_id AS ack_id, f.publish_time AS publish_time, received_at,
       last_received_at, deliveries, f.data AS data
FROM k
