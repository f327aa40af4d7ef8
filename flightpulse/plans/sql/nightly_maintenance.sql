WITH {{days}},
due AS (
    SELECT DATE '2025-11-02' AS summary_date
    UNION
    SELECT summary_date FROM days ANTI JOIN daily_stats USING (summary_date)
    WHERE summary_date < '2025-11-02'
),
daily AS (
    SELECT summary_date, coalesce(total_flights, 0) AS total_flights, avg_altitude
    FROM due LEFT JOIN days USING (summary_date)
    UNION ALL
    SELECT * EXCLUDE (created_at) FROM daily_stats ANTI JOIN due USING (summary_date)
)
SELECT daily.*,
       if(summary_date < '2025-10-31', coalesce(days.total_flights, 0), 0) AS rows_deleted,
       if(summary_date < '2025-10-31', 0, coalesce(days.total_flights, 0)) AS rows_left
FROM daily LEFT JOIN days USING (summary_date)
