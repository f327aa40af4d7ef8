WITH {{points}},
inside AS (
    SELECT *, step - row_number() OVER (PARTITION BY box_id, track_no ORDER BY step) AS run
    FROM points
    JOIN watch_boxes ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
)
SELECT box_id, icao24, callsign, min(created_at) AS entered_at, max(created_at) AS last_inside_at,
       count(*) AS points, min(altitude) AS min_altitude
FROM inside
GROUP BY box_id, icao24, callsign, started_at, run
