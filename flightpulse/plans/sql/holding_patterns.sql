WITH {{points}},
returns AS (
    SELECT a, b AS closing
    FROM points AS a JOIN points AS b USING (track_no, started_at)
    WHERE epoch(b.created_at - a.created_at) BETWEEN 180 AND 600
      AND a.velocity >= 50 AND b.velocity >= 50 AND {{km_from_a_to_b}} <= 2
)
SELECT b.icao24, b.callsign, b.started_at, count(DISTINCT closing.id) AS closing_points,
       min(closing.created_at) AS first_closed_at, max(closing.created_at) AS last_closed_at
FROM returns
JOIN points AS b ON b.track_no = a.track_no AND b.step > a.step AND b.step < closing.step
WHERE {{km_from_a_to_b}} BETWEEN 5 AND 30
GROUP BY 1, 2, 3
