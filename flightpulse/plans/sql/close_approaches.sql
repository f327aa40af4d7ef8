WITH {{located}},
aloft AS (SELECT * FROM located WHERE altitude >= 3000)
SELECT created_at::DATE AS report_date, a.icao24 AS icao24_a, b.icao24 AS icao24_b,
       count(DISTINCT created_at) AS moments, min(created_at) AS first_at,
       min({{km_from_a_to_b}}) AS min_distance_km
FROM aloft AS a JOIN aloft AS b USING (created_at)
WHERE a.icao24 < b.icao24 AND abs(a.altitude - b.altitude) < 300 AND {{km_from_a_to_b}} <= 5
GROUP BY 1, 2, 3
