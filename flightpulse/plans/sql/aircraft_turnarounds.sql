WITH {{movements}},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY moved_at, callsign NULLS FIRST) AS n
    FROM movements
)
SELECT a.icao24, a.callsign AS arrived_as, b.callsign AS left_as, a.moved_at AS landed_at,
       b.moved_at AS took_off_at, epoch(b.moved_at - a.moved_at) AS ground_seconds, b.lat, b.lon,
       a.icao24 = '000001' OR a.icao24 IN (
           SELECT icao24 FROM located GROUP BY icao24, created_at
           HAVING max(lat) - min(lat) > 0.125 OR max(lon) - min(lon) > 0.125
       ) AS shared_address
FROM numbered AS a JOIN numbered AS b ON b.icao24 = a.icao24 AND b.n = a.n + 1
WHERE a.movement = 'landing' AND b.movement = 'take_off' AND {{km_from_a_to_b}} <= 20
