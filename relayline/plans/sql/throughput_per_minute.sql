WITH f AS (SELECT regexp_replace(topic, '^projects/[^/]*/topics/', '') AS topic, output_message_id,
                  min(confirmed_at) AS "at" FROM relay_receipts GROUP BY ALL)
SELECT topic, date_trunc('minute', "at" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS minute_start, count(*) AS sends
FROM f GROUP BY ALL
