WITH judged AS (
    SELECT a.*, b.id AS donor, b.callsign AS new_callsign, b.airline AS new_airline,
           CASE WHEN b.id IS NULL THEN 'unmatched'
                WHEN min(b.callsign) OVER candidates <> max(b.callsign) OVER candidates
                THEN 'ambiguous'
                WHEN 1000 * {{km_from_a_to_b}} <= 400 * abs(epoch(b.created_at - a.created_at))
                THEN 'filled'
                ELSE 'unreachable' END AS outcome
    FROM (SELECT * FROM flight_logs WHERE coalesce(callsign, '') = '') a
    LEFT JOIN (SELECT * FROM flight_logs WHERE callsign <> '' AND icao24 <> '') b
        ON a.icao24 = b.icao24
       AND b.created_at >= a.created_at - INTERVAL 15 MINUTE
       AND b.created_at <= a.created_at + INTERVAL 15 MINUTE
    WINDOW candidates AS (PARTITION BY a.id)
    QUALIFY row_number() OVER (
        PARTITION BY a.id ORDER BY abs(epoch(b.created_at - a.created_at)), b.id DESC
    ) = 1
)
SELECT id, icao24, created_at, if(outcome = 'filled', new_callsign, callsign) AS callsign,
       if(outcome = 'filled', new_airline, airline) AS airline, outcome,
       if(outcome = 'filled', donor, NULL) AS donor_id
FROM judged
