WITH marks AS (
    SELECT icao24, created_at,
           time_bucket(INTERVAL 10 MINUTE, created_at) + to_minutes(unnest(range(0, 130, 10)))
               AS mark_time
    FROM flight_logs
    WHERE icao24 <> ''
)
SELECT mark_time, count(DISTINCT icao24) AS active_aircraft,
       count(DISTINCT icao24) FILTER (created_at >= mark_time - INTERVAL 15 MINUTE)
           AS visible_aircraft
FROM marks
WHERE created_at BETWEEN mark_time - INTERVAL 2 HOUR AND mark_time
GROUP BY mark_time
