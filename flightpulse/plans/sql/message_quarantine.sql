WITH {{decoded}}
SELECT topic_partition, msg_offset, {{verdict}} AS verdict
FROM decoded
