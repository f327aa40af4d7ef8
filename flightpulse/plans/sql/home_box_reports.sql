WITH {{labelled}}
SELECT icao24, callsign, lat, lon, velocity, altitude, airline, report_time, msg_offset,
       topic_partition
FROM labelled
