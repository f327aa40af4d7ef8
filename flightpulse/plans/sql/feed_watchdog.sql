WITH checks AS (
    SELECT unnest(generate_series(
        TIMESTAMP '2025-10-26 00:10:00', TIMESTAMP '2025-11-03 09:00:00', INTERVAL 10 MINUTE
    )) AS check_time
),
counted AS (
    SELECT check_time, count(id) AS reports
    FROM checks
    LEFT JOIN flight_logs
      ON created_at >= check_time - INTERVAL 10 MINUTE AND created_at < check_time
    GROUP BY check_time
)
SELECT check_time, reports, reports = 0 AS silent, created_at AS last_report,
       floor(epoch(check_time - created_at))::BIGINT AS stale_seconds
FROM counted ASOF LEFT JOIN flight_logs ON check_time > created_at
