WITH counted AS (
    SELECT created_at::DATE AS summary_date, count(*) AS log_rows,
           count(DISTINCT hour(created_at)) AS hours_covered
    FROM flight_logs
    WHERE created_at < '2025-11-03'
    GROUP BY 1
)
SELECT counted.*, total_flights AS stored_total, log_rows - total_flights AS shortfall,
       CASE WHEN daily_stats.summary_date IS NULL THEN 'missing'
            WHEN log_rows = total_flights THEN 'ok'
            ELSE 'differs' END AS status
FROM counted LEFT JOIN daily_stats USING (summary_date)
