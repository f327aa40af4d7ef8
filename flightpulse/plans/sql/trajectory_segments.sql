WITH {{located}},
numbered AS (
    SELECT *, created_at::DATE AS report_date,
           row_number() OVER (
               PARTITION BY icao24, callsign, created_at::DATE ORDER BY created_at, id
           ) AS point_no
    FROM located
)
SELECT icao24, callsign, report_date, (point_no + 99) // 100 AS segment, count(*) AS points,
       list(struct_pack(created_at, lat, lon, velocity, altitude) ORDER BY point_no) AS path
FROM numbered
GROUP BY 1, 2, 3, 4
