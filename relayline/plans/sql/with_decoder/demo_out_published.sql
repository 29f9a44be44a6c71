SELECT repair_utf8(data) AS data, md5(repair_utf8(data)) AS payload_md5 FROM pulled_messages WHERE data IS NOT NULL
