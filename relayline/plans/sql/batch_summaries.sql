SELECT batch_id, count(*) AS receipts, count(DISTINCT output_message_id) AS sends,
       count(DISTINCT payload_md5) AS payloads,
       count(DISTINCT regexp_replace(topic, '^projects/[^/]*/topics/', '')) AS topics,
       min(confirmed_at) AS first_confirmed_at, max(confirmed_at) AS last_confirmed_at
FROM relay_receipts GROUP BY batch_id
