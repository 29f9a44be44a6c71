SELECT regexp_replace(topic, '^projects/[^/]*/topics/', '') AS topic, output_message_id,
       min(confirmed_at) AS confirmed_at,
       strftime(min(confirmed_at) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%g') AS confirmed_at_text,
       arg_min(payload_md5, (confirmed_at, batch_id)) AS payload_md5,
       arg_min(batch_id, (confirmed_at, batch_id)) AS batch_id
FROM relay_receipts GROUP BY ALL
