SELECT ack_id, decode(repair_utf8(data)) AS text FROM pulled_messages
