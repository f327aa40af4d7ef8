WITH {{decoded}},
timed AS (
    SELECT topic_partition, received_at,
           (epoch_us(received_at) - epoch_seconds * 1000000) / 1e6 AS delay,
           msg_key IS NOT NULL AND epoch_seconds < lag(epoch_seconds) OVER (
               PARTITION BY topic_partition, msg_key ORDER BY msg_offset
           ) AS overtaken
    FROM decoded
    WHERE epoch_seconds IS NOT NULL
)
SELECT topic_partition, date_trunc('hour', received_at) AS hour_start, count(*) AS messages,
       median(delay) AS median_delay, max(delay) AS max_delay,
       count(*) FILTER (delay > 900) AS late, count(*) FILTER (overtaken) AS out_of_order
FROM timed
GROUP BY 1, 2
