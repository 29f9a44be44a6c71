SELECT 'projects/demo/topics/out' AS topic,
       hex(encode(concat_ws('|', CAST(event_id AS VARCHAR), event_type, props))) AS data_hex
FROM events
