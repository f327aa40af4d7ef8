WITH hourly AS (
    SELECT date_trunc('hour', created_at) AS stat_time, airline, velocity,
           count(airline) OVER (PARTITION BY stat_time, airline) AS airline_rows
    FROM flight_logs
    WHERE created_at IS NOT NULL
)
SELECT stat_time, count(*) AS total_flights, avg(velocity) AS avg_velocity,
       first(airline ORDER BY airline_rows DESC, airline) AS top_airline,
       TIMESTAMP '2025-11-03 09:00:00' AS created_at
FROM hourly
GROUP BY stat_time
