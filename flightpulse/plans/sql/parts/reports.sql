{{decoded}},
reports AS (
    SELECT topic_partition, msg_offset, received_at, icao24, callsign, country,
           make_timestamp(epoch_seconds * 1000000) AS report_time,
           latitude::DOUBLE AS lat, longitude::DOUBLE AS lon,
           velocity::DOUBLE AS velocity, altitude::DOUBLE AS altitude,
           coalesce(latitude BETWEEN 33 AND 39 AND longitude BETWEEN 124 AND 132, false) AS at_home,
           coalesce(icao24 <> '' AND epoch_seconds IS NOT NULL, false) AS trackable
    FROM decoded
)
