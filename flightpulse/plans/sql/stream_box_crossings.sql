WITH {{reports}},
points AS (
    SELECT * FROM reports
    WHERE trackable AND NOT isnan(lat) AND NOT isnan(lon)
    QUALIFY row_number() OVER (
        PARTITION BY icao24, callsign, report_time ORDER BY msg_offset DESC, topic_partition DESC
    ) = 1
)
SELECT icao24, callsign, report_time AS crossed_at,
       CASE WHEN at_home THEN 'enter' ELSE 'leave' END AS direction,
       lag(report_time) OVER track AS previous_at, lat, lon
FROM points
WINDOW track AS (PARTITION BY icao24, callsign ORDER BY report_time)
QUALIFY at_home <> lag(at_home) OVER track AND crossed_at - previous_at <= INTERVAL 15 MINUTE
