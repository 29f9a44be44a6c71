WITH d AS (SELECT DISTINCT ON (ack_id) * FROM pulled_messages),
e AS (SELECT unnest(map_keys(attributes)) AS k, unnest(map_values(attributes)) AS v FROM d)
SELECT k AS attr_key, count(*) AS deliveries, count(DISTINCT v) AS distinct_values,
       count(DISTINCT lower(regexp_replace(v, '^\s+|\s+$', '', 'g'))) AS distinct_normalised,
       count(*) FILTER (WHERE v IS NULL) AS null_values
FROM e GROUP BY k
