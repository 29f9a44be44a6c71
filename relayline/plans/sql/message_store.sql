WITH k AS (SELECT subscription, message_id,
                  arg_max({'publish_time': publish_time, 'ack_id': ack_id, 'attempt': delivery_attempt, 'data': data},
                          (received_at, ack_id)) AS l,
                  min(received_at) AS first_received_at, max(received_at) AS last_received_at,
                  count(DISTINCT ack_id) AS deliveries
           FROM pulled_messages GROUP BY ALL)
SELECT subscription, message_id, l.publish_time AS publish_time, first_received_at, last_received_at,
       l.ack_id AS last_ack_id, l.attempt AS delivery_attempt, deliveries, l.data AS data
FROM k
