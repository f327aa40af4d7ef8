located AS (
    SELECT * FROM flight_logs
    WHERE icao24 <> '' AND created_at IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)
