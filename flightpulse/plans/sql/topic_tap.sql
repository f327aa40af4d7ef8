SELECT topic_partition, msg_offset, decode(msg_key) AS key_text, decode(msg_value) AS value_text
FROM flight_messages
