WITH d AS (SELECT DISTINCT ON (ack_id) * FROM pulled_messages)
SELECT subscription, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS late,
       count(DISTINCT message_id) AS late_messages,
       CAST(floor(max(epoch_us(received_at) - epoch_us(publish_time)) / 1e6) AS BIGINT) AS max_late_s
FROM d WHERE epoch_us(received_at) - epoch_us(publish_time) > 600000000
GROUP BY ALL
