WITH of_airlines AS (
    SELECT * FROM dashboard_views, flight_logs
    WHERE airline IS NOT NULL AND (airlines IS NULL OR list_contains(airlines, airline))
),
on_maps AS (
    SELECT view_id, ahead, airline
    FROM dashboard_views, active_flights, (VALUES (0), (9)) clocks (ahead)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
      AND updated_at - to_hours(ahead) BETWEEN time_from AND time_to
),
shown (view_id, panel, label) AS (
    SELECT view_id, 'flight_path', airline FROM of_airlines
    WHERE created_at BETWEEN time_from AND time_to
      AND callsign IS NOT NULL AND (callsigns IS NULL OR list_contains(callsigns, callsign))
    UNION ALL
    SELECT view_id, 'callsigns', callsign FROM of_airlines
    UNION ALL
    SELECT view_id, 'velocity_map', NULL FROM on_maps WHERE ahead = 0
    UNION ALL
    SELECT view_id, 'airline_map', coalesce(carrier_class, airline)
    FROM on_maps LEFT JOIN carrier_classes USING (airline)
    UNION ALL
    SELECT NULL, 'volume_hour', strftime(created_at, '%Y-%m-%d %H:00') FROM flight_logs
    UNION ALL
    SELECT NULL, 'volume_minute', strftime(created_at, '%Y-%m-%d %H:%M') FROM flight_logs
)
SELECT *, count(*) AS row_count FROM shown GROUP BY view_id, panel, label
