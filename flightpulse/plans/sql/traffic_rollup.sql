SELECT CASE grouping(report_date, carrier_class, airline)
           WHEN 0 THEN 'airline' WHEN 1 THEN 'class' WHEN 3 THEN 'day' ELSE 'total' END AS level,
       report_date, carrier_class, airline, count(*) AS reports,
       count(DISTINCT nullif(icao24, '')) AS aircraft,
       avg(altitude) AS avg_altitude, avg(velocity) AS avg_velocity
FROM (
    SELECT created_at::DATE AS report_date, coalesce(carrier_class, airline) AS carrier_class,
           airline, icao24, altitude, velocity
    FROM flight_logs LEFT JOIN carrier_classes USING (airline)
    WHERE created_at IS NOT NULL
)
GROUP BY ROLLUP (report_date, carrier_class, airline)
