WITH {{labelled}},
hourly AS (
    SELECT date_trunc('hour', report_time) AS stat_time, airline, velocity,
           count(*) OVER (PARTITION BY stat_time, airline) AS airline_reports
    FROM labelled
    WHERE report_time IS NOT NULL
)
SELECT stat_time, count(*) AS total_flights, avg(velocity) AS avg_velocity,
       first(airline ORDER BY airline_reports DESC, airline) AS top_airline
FROM hourly
GROUP BY stat_time
