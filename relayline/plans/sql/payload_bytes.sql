SELECT ack_id, pos,
       (('0x' || substr(hex(data), 2 * pos + 1, 2))::INTEGER + 128) % 256 - 128 AS byte_value
FROM (SELECT ack_id, data, unnest(range(octet_length(data))) AS pos
      FROM pulled_messages WHERE data IS NOT NULL)
