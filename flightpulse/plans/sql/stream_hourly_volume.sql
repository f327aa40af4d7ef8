WITH {{reports}}
SELECT date_trunc('hour', report_time) AS hour_start, count(*) AS reports
FROM reports
WHERE at_home AND received_at BETWEEN report_time AND report_time + INTERVAL 2 HOUR
GROUP BY 1
