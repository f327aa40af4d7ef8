WITH {{reports}},
live AS (
    SELECT *, row_number() OVER (ORDER BY report_time, msg_offset, topic_partition) AS place
    FROM reports
    WHERE at_home AND trackable AND report_time >= '2025-11-03 07:00:00'
)
SELECT icao24, max(report_time) AS updated_at, arg_max(nullif(callsign, ''), place) AS callsign,
       arg_max(lat, place) AS lat, arg_max(lon, place) AS lon,
       arg_max(velocity, place) AS velocity, arg_max(altitude, place) AS altitude
FROM live
GROUP BY icao24
