-- Any copy may survive. Within one batch the job keeps the last on the topic.
WITH {{reports}}
SELECT icao24, report_time, topic_partition, msg_offset, callsign, lat, lon, velocity, altitude
FROM reports
WHERE trackable
QUALIFY row_number() OVER (
    PARTITION BY icao24, report_time ORDER BY msg_offset DESC, topic_partition DESC
) = 1
