WITH {{labelled}}
SELECT time_bucket(INTERVAL 5 MINUTE, report_time) - to_minutes(earlier) AS window_start, airline,
       count(*) AS reports, count(DISTINCT nullif(icao24, '')) AS aircraft,
       avg(velocity) AS avg_velocity
FROM (SELECT *, unnest([0, 5, 10]) AS earlier FROM labelled WHERE report_time IS NOT NULL)
GROUP BY 1, 2
