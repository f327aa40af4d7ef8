SELECT created_at::DATE AS report_date, count(*) AS reports,
       count(*) FILTER (coalesce(icao24, '') = '') AS keyless,
       count(*) FILTER (coalesce(callsign, '') = '') AS no_callsign,
       count(*) FILTER (lat IS NULL OR lon IS NULL) AS no_position,
       count(*) FILTER (created_at > '2025-11-03 09:00:00') AS in_future,
       count(*) - count(velocity) AS no_velocity,
       count(*) FILTER (velocity NOT BETWEEN 0 AND 400) AS impossible_velocity,
       count(*) - count(altitude) AS no_altitude,
       count(*) FILTER (abs(altitude) > 15000) AS impossible_altitude
FROM flight_logs
GROUP BY 1
