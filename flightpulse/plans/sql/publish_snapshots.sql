WITH {{states}}
SELECT icao24 AS msg_key, epoch_seconds, icao24, callsign, country,
       longitude, latitude, altitude, velocity
FROM states
