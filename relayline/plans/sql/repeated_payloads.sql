SELECT md5(data) AS payload_md5, octet_length(data) AS n_bytes,
       count(DISTINCT (subscription, message_id)) AS messages, count(DISTINCT subscription) AS subscriptions
FROM pulled_messages WHERE data IS NOT NULL
GROUP BY data HAVING count(DISTINCT (subscription, message_id)) > 1
