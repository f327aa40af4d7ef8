WITH RECURSIVE {{points}},
walk AS (
    SELECT track_no, started_at, step, id, NULL::BIGINT AS trusted_id, 0::DOUBLE AS needed_velocity,
           struct_pack(id, created_at, lat, lon) AS a
    FROM points
    WHERE created_at = started_at
    UNION ALL
    SELECT b.track_no, b.started_at, b.step, b.id, a.id,
           1000 * {{km_from_a_to_b}} / epoch(b.created_at - a.created_at) AS needed,
           if(needed > 400, a, struct_pack(b.id, b.created_at, b.lat, b.lon))
    FROM walk
    JOIN points AS b
      ON b.track_no = walk.track_no AND b.started_at = walk.started_at AND b.step = walk.step + 1
)
SELECT id, icao24, callsign, created_at, trusted_id, needed_velocity
FROM walk JOIN flight_logs USING (id)
WHERE needed_velocity > 400
