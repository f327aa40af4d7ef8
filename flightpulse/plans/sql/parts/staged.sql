{{labelled}},
staged AS (
    SELECT icao24, callsign, lat, lon, velocity, altitude, airline, report_time AS updated_at
    FROM labelled
    WHERE trackable
    QUALIFY row_number() OVER (
        PARTITION BY icao24 ORDER BY report_time DESC, msg_offset DESC, topic_partition DESC
    ) = 1
)
