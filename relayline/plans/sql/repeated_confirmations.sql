SELECT regexp_replace(topic, '^projects/[^/]*/topics/', '') AS topic, output_message_id, count(*) AS receipts,
       min(confirmed_at) AS first_confirmed_at, max(confirmed_at) AS last_confirmed_at,
       count(DISTINCT batch_id) AS batches
FROM relay_receipts GROUP BY ALL HAVING count(*) > 1
