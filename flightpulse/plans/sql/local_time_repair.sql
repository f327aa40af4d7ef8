WITH {{points}},
lone AS (SELECT * FROM points QUALIFY count(*) OVER (PARTITION BY track_no, started_at) = 1),
misplaced AS (
    SELECT DISTINCT a.icao24, a.callsign, a.created_at
    FROM lone AS a
    JOIN located AS b ON a.icao24 = b.icao24 AND a.callsign IS NOT DISTINCT FROM b.callsign,
         LATERAL (SELECT abs(epoch(a.created_at - INTERVAL 9 HOUR - b.created_at)) AS seconds_apart)
    WHERE seconds_apart <= 900 AND 1000 * {{km_from_a_to_b}} <= 400 * seconds_apart
)
SELECT id, located.icao24, located.callsign, located.created_at AS stored_at,
       located.created_at - INTERVAL 9 HOUR AS corrected_at
FROM located
JOIN misplaced
  ON misplaced.icao24 = located.icao24 AND misplaced.created_at = located.created_at
 AND misplaced.callsign IS NOT DISTINCT FROM located.callsign
