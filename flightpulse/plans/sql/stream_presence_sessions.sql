WITH {{reports}},
gaps AS (
    SELECT icao24, report_time,
           report_time - lag(report_time) OVER (PARTITION BY icao24 ORDER BY report_time) AS gap
    FROM reports
    WHERE at_home AND trackable
),
stays AS (
    SELECT *,
           count(*) FILTER (gap > INTERVAL 2 HOUR) OVER (PARTITION BY icao24 ORDER BY report_time)
               AS stay
    FROM gaps
)
SELECT icao24, min(report_time) AS first_seen, max(report_time) AS last_seen, count(*) AS reports,
       max(report_time) < '2025-11-03 07:00:00' AS expired
FROM stays
GROUP BY icao24, stay
