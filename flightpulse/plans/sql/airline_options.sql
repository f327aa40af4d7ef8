SELECT airline, row_number() OVER (ORDER BY airline NULLS LAST) AS list_position
FROM flight_logs
GROUP BY airline
