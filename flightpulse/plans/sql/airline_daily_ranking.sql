WITH daily AS (
    SELECT created_at::DATE AS report_date, airline, count(*) AS reports
    FROM flight_logs
    WHERE created_at IS NOT NULL AND airline IS NOT NULL
    GROUP BY 1, 2
)
SELECT today.*,
       today.reports / sum(today.reports) OVER (PARTITION BY today.report_date) AS share,
       (rank() OVER (PARTITION BY today.report_date ORDER BY today.reports DESC))::INT AS day_rank,
       today.reports - coalesce(yesterday.reports, 0) AS day_change
FROM daily AS today
LEFT JOIN daily AS yesterday
  ON yesterday.airline = today.airline AND yesterday.report_date = today.report_date - 1
