WITH {{frames}}
SELECT frame, icao24, report_time, callsign, airline,
       coalesce(carrier_class, airline) AS carrier_class, lat, lon, velocity, altitude
FROM frames LEFT JOIN carrier_classes USING (airline)
