SELECT created_at AS report_time, airline, callsign, icao24, lat, lon, velocity, altitude
FROM flight_logs
WHERE created_at BETWEEN '2025-11-03 08:00:00' AND '2025-11-03 09:00:00'
  AND airline IN ('Velmoran Air', 'T''ollo Air', 'Unknown')
  AND callsign IS NOT NULL
ORDER BY report_time
