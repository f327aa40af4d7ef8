WITH {{located}},
seen AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, created_at) + to_minutes(unnest([0, 15])) AS frame_time
    FROM located
)
SELECT frame_time, icao24, created_at, callsign, airline, lat, lon, velocity, {{band}} AS band
FROM seen
WHERE created_at <= frame_time
QUALIFY row_number() OVER (PARTITION BY frame_time, icao24 ORDER BY created_at DESC, id DESC) = 1
