WITH {{located}},
linked AS (
    SELECT *, lag(id) OVER (PARTITION BY icao24 ORDER BY created_at, id) AS previous_id FROM located
)
SELECT b.id, b.icao24, b.previous_id, epoch(b.created_at - a.created_at) AS gap_seconds,
       {{km_from_a_to_b}} AS distance_km,
       1000 * distance_km / nullif(gap_seconds, 0) AS implied_velocity,
       (b.altitude - a.altitude) / nullif(gap_seconds, 0) AS climb_rate
FROM linked AS b LEFT JOIN located AS a ON a.id = b.previous_id
