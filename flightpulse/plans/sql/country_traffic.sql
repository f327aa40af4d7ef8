WITH {{reports}}
SELECT country, count(*) AS reports, count(DISTINCT icao24) AS aircraft,
       count(*) FILTER (at_home) AS box_reports,
       count(DISTINCT icao24) FILTER (at_home) AS box_aircraft,
       avg(altitude) FILTER (at_home) AS box_avg_altitude
FROM reports
WHERE icao24 <> ''
GROUP BY country
