WITH {{points}},
runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY track_no, lat, lon ORDER BY step) AS run
    FROM points
)
SELECT icao24, callsign, min(created_at) AS frozen_from, max(created_at) AS frozen_to,
       count(*) AS points, lat, lon
FROM runs
GROUP BY icao24, callsign, started_at, lat, lon, run
HAVING epoch(frozen_to - frozen_from) >= 120 AND max(velocity) >= 50
