days AS (
    SELECT created_at::DATE AS summary_date, count(*) AS total_flights,
           avg(altitude) AS avg_altitude
    FROM flight_logs
    WHERE created_at IS NOT NULL
    GROUP BY 1
)
