SELECT ack_id, octet_length(data) = 0 AS is_empty FROM pulled_messages
