WITH {{staged}},
winners AS (
    SELECT staged.*, CASE WHEN stored.icao24 IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM staged LEFT JOIN active_flights AS stored ON staged.icao24 = stored.icao24
    WHERE stored.updated_at IS NULL OR stored.updated_at <= staged.updated_at
)
SELECT * FROM winners
UNION ALL
SELECT *, 'kept' FROM active_flights ANTI JOIN winners USING (icao24)
