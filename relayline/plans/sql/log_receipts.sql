WITH m AS (SELECT host, log_file, line_no,
  regexp_extract(line, '^(\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) .*TOPIC_ID: ([^, ]+), Send Confirmed Timestamp: (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}), MESSAGE_ID_IN_OUTPUT_TOPIC: (\d+)$', ['t', 'topic', 's', 'n']) AS g
  FROM relay_log),
p AS (SELECT host, log_file, line_no, g.topic AS topic, g.n AS output_message_id,
             strptime(g.t, '%y/%m/%d %H:%M:%S') AT TIME ZONE 'UTC' AS log_time,
             strptime(g.s, '%Y-%m-%d %H:%M:%S.%g') AT TIME ZONE 'UTC' AS stated
      FROM m WHERE g.topic <> '')
SELECT host, log_file, line_no, topic, output_message_id, log_time,
       CASE WHEN epoch_us(stated) - epoch_us(log_time) >= 4 * 3600000000 THEN stated - INTERVAL 8 HOUR
            ELSE stated END AS confirmed_at
FROM p
