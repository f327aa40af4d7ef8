decoded AS (
    SELECT topic_partition, msg_offset, msg_key, msg_value, received_at,
           doc IS NOT NULL AS is_object,
           CASE WHEN json_type(doc, 'timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc ->> 'timestamp' AS BIGINT) END AS epoch_seconds,
           doc ->> 'icao24' AS icao24,
           doc ->> 'callsign' AS callsign,
           doc ->> 'country' AS country,
           numbers[1] AS longitude, numbers[2] AS latitude,
           numbers[3] AS altitude, numbers[4] AS velocity
    FROM (
        SELECT *,
               [CASE WHEN json_type(doc, name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       OR (doc ->> name) = 'NaN'
                     THEN TRY_CAST(doc ->> name AS FLOAT) END
                FOR name IN ['longitude', 'latitude', 'altitude', 'velocity']] AS numbers
        FROM (
            SELECT *,
                   CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{')
                        THEN text::JSON END AS doc
            FROM (SELECT *, TRY(decode(msg_value)) AS text FROM flight_messages)
        )
    )
)
