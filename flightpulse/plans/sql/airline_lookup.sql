WITH {{decoded}},
named AS (
    SELECT callsign, code, coalesce(airline_codes.airline, code, 'Unknown') AS airline, messages
    FROM (SELECT callsign, {{code}} AS code, count(*) AS messages FROM decoded GROUP BY callsign)
    LEFT JOIN airline_codes USING (code)
)
SELECT callsign, code, airline, coalesce(carrier_class, airline) AS carrier_class, messages
FROM named LEFT JOIN carrier_classes USING (airline)
