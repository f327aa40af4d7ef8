WITH {{decoded}}
SELECT * EXCLUDE (msg_key, msg_value, received_at, is_object) FROM decoded
