expected_state AS (
    SELECT icao24, callsign, lat, lon, velocity, altitude, airline, created_at AS updated_at
    FROM flight_logs
    WHERE icao24 <> '' AND created_at BETWEEN '2025-11-03 07:00:00' AND '2025-11-03 09:00:00'
    QUALIFY row_number() OVER (PARTITION BY icao24 ORDER BY created_at DESC, id DESC) = 1
)
