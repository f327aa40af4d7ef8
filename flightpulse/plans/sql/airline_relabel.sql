SELECT id, callsign, coded.airline AS old_airline,
       coalesce(airline_codes.airline, code, 'Unknown') AS new_airline
FROM (SELECT *, {{code}} AS code FROM flight_logs) AS coded
LEFT JOIN airline_codes USING (code)
WHERE old_airline IS DISTINCT FROM new_airline
