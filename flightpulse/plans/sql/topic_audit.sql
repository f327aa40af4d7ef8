WITH {{decoded}},
marked AS (
    SELECT *, coalesce(octet_length(msg_key), 0) > 0 AS has_key,
           count(DISTINCT topic_partition) OVER (PARTITION BY msg_key) AS key_partitions,
           count(*) OVER (PARTITION BY topic_partition, msg_key) AS key_messages
    FROM decoded
)
SELECT topic_partition, count(*) AS messages,
       max(msg_offset) - min(msg_offset) + 1 - count(*) AS missing_offsets,
       count(*) FILTER (NOT has_key) AS keyless,
       count(*) FILTER (has_key AND msg_key <> encode(icao24)) AS wrongly_keyed,
       count(DISTINCT msg_key) FILTER (has_key) AS keys,
       count(DISTINCT msg_key) FILTER (has_key AND key_partitions > 1) AS split_keys,
       coalesce(max(key_messages) FILTER (has_key), 0) / count(*) AS busiest_key_share
FROM marked
GROUP BY topic_partition
