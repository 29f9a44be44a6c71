SELECT ack_id, subscription, octet_length(data) AS n_bytes, well_formed_prefix(data) AS good_prefix,
       attributes['content_type'] AS content_type
FROM pulled_messages WHERE data IS NOT NULL AND NOT is_well_formed_utf8(data)
