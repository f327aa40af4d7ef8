WITH {{located}}
SELECT icao24, callsign, created_at::DATE AS report_date, count(*) AS points,
       list(struct_pack(created_at, lat, lon, velocity, altitude) ORDER BY created_at, id) AS path
FROM located
GROUP BY 1, 2, 3
