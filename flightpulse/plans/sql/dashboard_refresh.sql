WITH {{frames}}
SELECT 'flight_path' AS panel, count(*) AS row_count
FROM flight_logs
WHERE created_at BETWEEN '2025-11-03 08:00:00' AND '2025-11-03 09:00:00'
  AND airline IS NOT NULL AND callsign IS NOT NULL
UNION ALL SELECT 'velocity_map', count(*) FROM frames WHERE frame = 'A'
UNION ALL SELECT 'airline_map', count(*) FROM frames
UNION ALL SELECT 'total_flights', count(*) FROM daily_stats
UNION ALL SELECT 'avg_altitude', count(*) FROM daily_stats
UNION ALL SELECT 'hourly_volume', count(*)
          FROM (SELECT DISTINCT date_trunc('hour', created_at) FROM flight_logs)
UNION ALL SELECT 'airlines', count(*) FROM (SELECT DISTINCT airline FROM flight_logs)
UNION ALL SELECT 'callsigns', count(*)
          FROM (SELECT DISTINCT callsign FROM flight_logs WHERE airline IS NOT NULL)
