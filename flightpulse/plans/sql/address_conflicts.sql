WITH {{located}},
conflicts AS (
    SELECT icao24, created_at, count(DISTINCT (lat, lon)) AS positions
    FROM located
    GROUP BY icao24, created_at
    HAVING max(lat) - min(lat) > 0.125 OR max(lon) - min(lon) > 0.125
)
SELECT icao24, count(DISTINCT created_at) AS conflicts, min(created_at) AS first_at,
       max(created_at) AS last_at, max(positions) AS max_positions,
       count(DISTINCT nullif(callsign, '')) AS callsigns
FROM conflicts JOIN located USING (icao24, created_at)
GROUP BY icao24
