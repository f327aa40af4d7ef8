WITH {{staged}},
merged AS (
    SELECT * EXCLUDE (from_message)
    FROM (SELECT *, false AS from_message FROM active_flights UNION ALL SELECT *, true FROM staged)
    QUALIFY row_number() OVER (
        PARTITION BY icao24 ORDER BY updated_at DESC NULLS LAST, from_message DESC
    ) = 1
)
SELECT 'logs' AS target, icao24, callsign, lat, lon, velocity, altitude, airline,
       created_at AS report_time
FROM flight_logs
UNION ALL
SELECT 'logs', icao24, callsign, lat, lon, velocity, altitude, airline, report_time FROM labelled
UNION ALL
SELECT 'active', * FROM merged WHERE updated_at IS NULL OR updated_at >= '2025-11-03 07:00:00'
