WITH {{decoded}}
SELECT time_bucket(INTERVAL 10 MINUTE, received_at) AS window_start, topic_partition,
       count(*) AS messages, count(*) FILTER (NOT is_object) AS unreadable,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM decoded
GROUP BY 1, 2
