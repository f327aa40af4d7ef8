{{located}},
points AS (
    SELECT * EXCLUDE (continues),
           max(CASE WHEN continues THEN NULL ELSE created_at END) OVER track AS started_at,
           row_number() OVER track AS step,
           dense_rank() OVER (ORDER BY icao24, callsign) AS track_no
    FROM (
        SELECT *,
               created_at - lag(created_at) OVER (PARTITION BY icao24, callsign ORDER BY created_at)
                   <= INTERVAL 15 MINUTE AS continues
        FROM (
            SELECT * FROM located
            QUALIFY id = max(id) OVER (PARTITION BY icao24, callsign, created_at)
        )
    )
    WINDOW track AS (PARTITION BY icao24, callsign ORDER BY created_at)
)
