WITH {{reports}}
SELECT box_id, date_trunc('hour', report_time) AS hour_start, count(*) AS reports,
       avg(altitude) AS avg_altitude
FROM reports
JOIN watch_boxes ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
WHERE report_time IS NOT NULL
GROUP BY 1, 2
