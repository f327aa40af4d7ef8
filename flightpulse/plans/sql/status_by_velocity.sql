SELECT {{band}} AS band, count(*) AS aircraft,
       count(*) / sum(count(*)) OVER () AS share, avg(altitude) AS avg_altitude
FROM active_flights
WHERE updated_at IS NULL OR updated_at >= '2025-11-03 07:00:00'
GROUP BY 1
