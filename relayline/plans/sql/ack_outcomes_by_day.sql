SELECT subscription, CAST("at" AT TIME ZONE 'UTC' AS DATE) AS day, action, result,
       count(*) AS calls, count(DISTINCT ack_id) AS ack_ids,
       count(*) FILTER (WHERE ack_id NOT IN (SELECT ack_id FROM pulled_messages)) AS unmatched
FROM ack_events GROUP BY ALL
