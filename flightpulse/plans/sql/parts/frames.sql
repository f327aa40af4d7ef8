frames AS (
    SELECT CASE WHEN updated_at <= '2025-11-03 09:00:00' THEN 'A' ELSE 'B' END AS frame,
           icao24, updated_at AS report_time, callsign, airline, lat, lon, velocity, altitude
    FROM active_flights
    WHERE lat IS NOT NULL AND lon IS NOT NULL
      AND (updated_at BETWEEN '2025-11-03 08:45:00' AND '2025-11-03 09:00:00'
           OR updated_at - INTERVAL 9 HOUR BETWEEN '2025-11-03 08:45:00' AND '2025-11-03 09:00:00')
)
