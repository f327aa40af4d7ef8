SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS reports
FROM flight_logs
GROUP BY hour_start
ORDER BY hour_start DESC NULLS FIRST
