SELECT kind, sender, count(*) AS reports
FROM (
    SELECT 'icao24' AS kind, icao24 AS sender FROM flight_logs
    UNION ALL
    SELECT 'callsign', callsign FROM flight_logs
)
WHERE sender <> ''
GROUP BY kind, sender
QUALIFY 1000 * count(*) >= sum(count(*)) OVER (PARTITION BY kind)
