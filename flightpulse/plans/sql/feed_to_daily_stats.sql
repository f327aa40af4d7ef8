WITH {{states}},
history AS (
    SELECT icao24, make_timestamp(epoch_seconds * 1000000) AS created_at,
           altitude::FLOAT::DOUBLE AS altitude,
           epoch_seconds = max(epoch_seconds) OVER (PARTITION BY icao24) AS is_latest
    FROM states
    WHERE latitude::FLOAT BETWEEN 33 AND 39 AND longitude::FLOAT BETWEEN 124 AND 132
)
SELECT created_at::DATE AS summary_date, count(*) AS total_flights, avg(altitude) AS avg_altitude,
       count(DISTINCT icao24) FILTER (is_latest AND created_at >= '2025-11-03 07:00:00')
           AS active_aircraft
FROM history
WHERE created_at IS NOT NULL
GROUP BY 1
