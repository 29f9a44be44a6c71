SELECT subscription, count(*) AS payloads,
       count(*) FILTER (WHERE repair_utf8(data) <> data) AS changed,
       count(*) FILTER (WHERE repair_utf8(repair_utf8(data)) = repair_utf8(data)) AS stable,
       sum(octet_length(repair_utf8(data)) - octet_length(data))::BIGINT AS grown_bytes
FROM pulled_messages WHERE data IS NOT NULL GROUP BY subscription
