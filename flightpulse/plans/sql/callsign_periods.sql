WITH named AS (
    SELECT *,
           callsign IS DISTINCT FROM lag(callsign) OVER (PARTITION BY icao24 ORDER BY created_at, id)
               AS changed
    FROM flight_logs
    WHERE icao24 <> '' AND callsign <> '' AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY icao24 ORDER BY created_at, id) AS period_no
    FROM named
)
SELECT icao24, period_no, callsign, min(created_at) AS valid_from,
       lead(min(created_at)) OVER (PARTITION BY icao24 ORDER BY period_no) AS valid_to,
       count(*) AS reports
FROM numbered
GROUP BY icao24, period_no, callsign
