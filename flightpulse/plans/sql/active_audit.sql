WITH {{expected_state}}
SELECT coalesce(s.icao24, e.icao24) AS icao24, s.updated_at AS stored_at,
       e.updated_at AS expected_at,
       CASE WHEN s.icao24 IS NULL THEN 'missing'
            WHEN e.icao24 IS NULL AND s.updated_at < '2025-11-03 07:00:00' THEN 'expired'
            WHEN e.icao24 IS NULL THEN 'orphan'
            WHEN s.updated_at IS NULL OR s.updated_at < e.updated_at THEN 'behind'
            WHEN s.updated_at > e.updated_at THEN 'ahead'
            WHEN s IS DISTINCT FROM e THEN 'differs'
            ELSE 'ok' END AS status
FROM active_flights AS s FULL JOIN expected_state AS e ON s.icao24 = e.icao24
