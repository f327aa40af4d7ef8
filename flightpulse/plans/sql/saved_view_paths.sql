SELECT view_id, row_number() OVER (PARTITION BY view_id ORDER BY created_at, id) AS point_no,
       id, created_at, airline, callsign, icao24, lat, lon
FROM dashboard_views
JOIN flight_logs ON created_at BETWEEN time_from AND time_to
WHERE airline IS NOT NULL AND callsign IS NOT NULL
  AND (airlines IS NULL OR list_contains(airlines, airline))
  AND (callsigns IS NULL OR list_contains(callsigns, callsign))
