{{polls}},
states AS (
    SELECT poll_id, state_index::INT AS state_index, epoch_seconds,
           state ->> 0 AS icao24,
           regexp_replace(
               state ->> 1, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
           ) AS callsign,
           state ->> 2 AS country,
           TRY_CAST((state -> 3)::VARCHAR AS BIGINT) AS position_time,
           TRY_CAST((state -> 4)::VARCHAR AS BIGINT) AS contact_time,
           TRY_CAST((state -> 5)::VARCHAR AS DOUBLE) AS longitude,
           TRY_CAST((state -> 6)::VARCHAR AS DOUBLE) AS latitude,
           TRY_CAST((state -> 7)::VARCHAR AS DOUBLE) AS altitude,
           TRY_CAST((state -> 8)::VARCHAR AS BOOLEAN) AS on_ground,
           TRY_CAST((state -> 9)::VARCHAR AS DOUBLE) AS velocity,
           TRY_CAST((state -> 10)::VARCHAR AS DOUBLE) AS heading,
           TRY_CAST((state -> 11)::VARCHAR AS DOUBLE) AS climb_rate,
           TRY_CAST((state -> 12)::VARCHAR AS BIGINT[]) AS sensors,
           TRY_CAST((state -> 13)::VARCHAR AS DOUBLE) AS geo_altitude,
           state ->> 14 AS squawk,
           TRY_CAST((state -> 15)::VARCHAR AS BOOLEAN) AS ident,
           TRY_CAST((state -> 16)::VARCHAR AS INT) AS position_source
    FROM all_states
    WHERE (state ->> 0) <> ''
)
