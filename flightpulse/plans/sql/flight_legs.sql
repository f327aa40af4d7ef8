WITH {{points}}
SELECT b.icao24, b.callsign, b.started_at, max(b.created_at) AS ended_at, count(*) AS points,
       first(b.airline ORDER BY b.created_at) AS airline,
       coalesce(sum({{km_from_a_to_b}}), 0) AS distance_km,
       max(b.altitude) AS max_altitude, avg(b.velocity) AS avg_velocity
FROM points AS b
LEFT JOIN points AS a
  ON a.track_no = b.track_no AND a.started_at = b.started_at AND a.step = b.step - 1
GROUP BY 1, 2, 3
