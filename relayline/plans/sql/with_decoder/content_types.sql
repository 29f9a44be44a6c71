WITH d AS (SELECT DISTINCT ON (ack_id) *,
             lower(regexp_replace(attributes['content_type'], '^\s+|\s+$', '', 'g')) AS ct FROM pulled_messages)
SELECT subscription, CASE WHEN ct <> '' THEN ct END AS content_type, count(*) AS deliveries,
       count(*) FILTER (WHERE octet_length(data) = 0) AS empty,
       count(*) FILTER (WHERE data IS NOT NULL AND NOT is_well_formed_utf8(data)) AS invalid_utf8,
       count(*) FILTER (WHERE data IS NULL) AS null_payloads
FROM d GROUP BY ALL
