WITH {{days}},
runs AS (SELECT unnest([DATE '2025-11-01', DATE '2025-11-02', DATE '2025-11-04']) AS summary_date)
SELECT summary_date, coalesce(days.total_flights, 0) AS total_flights, days.avg_altitude,
       CASE WHEN stored.summary_date IS NULL THEN summary_date + INTERVAL 1 DAY
            ELSE stored.created_at END AS created_at
FROM runs
LEFT JOIN days USING (summary_date)
LEFT JOIN daily_stats AS stored USING (summary_date)
UNION ALL
SELECT * FROM daily_stats ANTI JOIN runs USING (summary_date)
