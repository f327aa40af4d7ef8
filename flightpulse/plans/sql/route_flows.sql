WITH {{points}},
legs AS (
    SELECT floor(2 * arg_min(lat, step))::BIGINT AS from_row,
           floor(2 * arg_min(lon, step))::BIGINT AS from_col,
           floor(2 * arg_max(lat, step))::BIGINT AS to_row,
           floor(2 * arg_max(lon, step))::BIGINT AS to_col,
           icao24, epoch(max(created_at) - started_at) AS seconds
    FROM points
    GROUP BY icao24, callsign, started_at
    HAVING count(*) >= 2
)
SELECT from_row, from_col, to_row, to_col, count(*) AS legs, count(DISTINCT icao24) AS aircraft,
       median(seconds) AS median_seconds
FROM legs
GROUP BY ALL
