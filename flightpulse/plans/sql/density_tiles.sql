SELECT zoom, floor((lon + 180) / 360 * pow(2, zoom))::INT AS tile_x,
       floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * pow(2, zoom))::INT AS tile_y,
       count(*) AS reports, count(DISTINCT nullif(icao24, '')) AS aircraft,
       avg(velocity) AS avg_velocity
FROM (SELECT *, unnest([6, 8, 10, 12]) AS zoom FROM flight_logs)
WHERE lat BETWEEN -85 AND 85 AND lon >= -180 AND lon < 180
GROUP BY 1, 2, 3
