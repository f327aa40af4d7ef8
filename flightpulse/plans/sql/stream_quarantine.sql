WITH {{decoded}}
SELECT msg_offset, topic_partition, msg_key, msg_value, received_at, {{verdict}} AS verdict
FROM decoded
WHERE verdict NOT IN ('ok', 'outside_box')
