SELECT callsign, row_number() OVER (ORDER BY callsign NULLS LAST) AS list_position
FROM flight_logs
WHERE airline IN ('Velmoran Air', 'T''ollo Air', 'Unknown')
GROUP BY callsign
