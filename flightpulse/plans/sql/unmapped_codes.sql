WITH coded AS (
    SELECT *, {{code}} AS code, count(*) OVER (PARTITION BY callsign) AS callsign_rows
    FROM flight_logs
)
SELECT code, count(*) AS reports, count(DISTINCT nullif(icao24, '')) AS aircraft,
       first(callsign ORDER BY callsign_rows DESC, callsign) AS top_callsign,
       max(created_at) AS last_seen,
       row_number() OVER (ORDER BY count(*) DESC, code) AS priority
FROM coded ANTI JOIN airline_codes USING (code)
WHERE code <> ''
GROUP BY code
