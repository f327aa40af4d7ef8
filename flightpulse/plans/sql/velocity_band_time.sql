WITH {{points}},
lasting AS (
    SELECT airline, {{band}} AS band,
           epoch(lead(created_at) OVER (PARTITION BY track_no ORDER BY step) - created_at) AS seconds
    FROM points
)
SELECT airline, band, sum(seconds) AS band_seconds,
       sum(seconds) / sum(sum(seconds)) OVER (PARTITION BY airline) AS share
FROM lasting
WHERE seconds <= 900
GROUP BY airline, band
