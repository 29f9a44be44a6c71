SELECT *, regexp_extract(subscription, '[^/]*$') AS sub_id,
       CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS publish_date
FROM pulled_messages
