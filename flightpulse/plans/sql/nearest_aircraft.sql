WITH {{frames}},
shown AS (SELECT * FROM frames WHERE frame = 'A')
SELECT a.icao24,
       (row_number() OVER (PARTITION BY a.icao24 ORDER BY {{km_from_a_to_b}}, b.icao24))::INT
           AS neighbour_rank,
       b.icao24 AS neighbour, {{km_from_a_to_b}} AS distance_km
FROM shown AS a JOIN shown AS b ON a.icao24 <> b.icao24
QUALIFY neighbour_rank <= 3
