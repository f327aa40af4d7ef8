WITH {{points}},
minutes AS (
    SELECT track_no, started_at,
           unnest(generate_series(date_trunc('minute', started_at), max(created_at), INTERVAL 1 MINUTE))
               AS sample_time
    FROM points
    GROUP BY track_no, started_at
),
bracketed AS (
    SELECT sample_time, a, b, a.created_at = sample_time AS observed,
           epoch(sample_time - a.created_at) / epoch(b.created_at - a.created_at) AS progress
    FROM minutes
    ASOF JOIN points AS a ON a.track_no = minutes.track_no AND sample_time >= a.created_at
    ASOF JOIN points AS b ON b.track_no = minutes.track_no AND sample_time <= b.created_at
    WHERE sample_time >= minutes.started_at
)
SELECT a.icao24, a.callsign, sample_time,
       if(observed, a.lat, a.lat + (b.lat - a.lat) * progress) AS lat,
       if(observed, a.lon, a.lon + (b.lon - a.lon) * progress) AS lon,
       if(observed, a.altitude, a.altitude + (b.altitude - a.altitude) * progress) AS altitude,
       observed
FROM bracketed
