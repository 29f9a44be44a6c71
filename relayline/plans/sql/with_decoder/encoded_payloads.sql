SELECT ack_id, repair_utf8(data) AS data, octet_length(repair_utf8(data)) AS n_bytes,
       md5(repair_utf8(data)) AS payload_md5
FROM pulled_messages
