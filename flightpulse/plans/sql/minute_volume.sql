SELECT *,
       (sum(reports) OVER (ORDER BY minute_start RANGE INTERVAL 14 MINUTE PRECEDING))::BIGINT
           AS reports_15m
FROM (
    SELECT date_trunc('minute', created_at) AS minute_start, count(*) AS reports,
           count(DISTINCT nullif(icao24, '')) AS aircraft
    FROM flight_logs
    WHERE created_at IS NOT NULL
    GROUP BY 1
)
