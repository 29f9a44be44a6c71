WITH m AS (SELECT host,
  regexp_extract(line, '^(\d{2}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}) ERROR .*publish failed for topic ([^: ]+): ([A-Z_]+)', ['t', 'topic', 'code']) AS g
  FROM relay_log)
SELECT host, date_trunc('hour', strptime(g.t, '%y/%m/%d %H:%M:%S')) AT TIME ZONE 'UTC' AS hour_start,
       g.topic AS topic, g.code AS code, count(*) AS errors
FROM m WHERE g.topic <> '' GROUP BY ALL
