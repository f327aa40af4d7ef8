WITH {{labelled}}
SELECT icao24, callsign, report_time AS created_at, lat, lon, velocity, altitude, airline
FROM labelled
WHERE trackable AND NOT EXISTS (
    SELECT 1 FROM flight_logs AS stored
    WHERE stored.icao24 = labelled.icao24 AND stored.created_at = labelled.report_time
      AND stored.callsign IS NOT DISTINCT FROM labelled.callsign
)
QUALIFY row_number() OVER (
    PARTITION BY icao24, callsign, report_time ORDER BY msg_offset DESC, topic_partition DESC
) = 1
