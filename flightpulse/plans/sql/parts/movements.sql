{{points}},
flown AS (
    SELECT *, arg_min_null(airline, created_at) OVER leg AS first_airline
    FROM (SELECT *, CASE WHEN abs(altitude) <= 15000 THEN altitude END AS height FROM points)
    WINDOW leg AS (PARTITION BY track_no, started_at)
    QUALIFY max(height) OVER leg >= 1500
),
steady AS (
    SELECT a.track_no, a.started_at, min(a.created_at) AS first_at, max(b.created_at) AS last_at
    FROM flown AS a
    JOIN flown AS b ON (b.track_no, b.started_at, b.step) = (a.track_no, a.started_at, a.step + 1)
    WHERE 1000 * {{km_from_a_to_b}} <= 400 * epoch(b.created_at - a.created_at)
    GROUP BY 1, 2
),
movements AS (
    SELECT icao24, callsign, first_airline AS airline,
           CASE created_at WHEN first_at THEN 'take_off' ELSE 'landing' END AS movement,
           created_at AS moved_at, lat, lon
    FROM flown JOIN steady USING (track_no, started_at)
    WHERE created_at IN (first_at, last_at)
      AND coalesce(height < 500, velocity >= 0 AND velocity < 50)
)
