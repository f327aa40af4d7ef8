WITH heard AS (
    SELECT created_at FROM flight_logs
    WHERE created_at BETWEEN '2025-10-26 00:00:00' AND '2025-11-03 09:00:00'
    UNION VALUES (TIMESTAMP '2025-10-26 00:00:00'), (TIMESTAMP '2025-11-03 09:00:00')
)
SELECT created_at AS silent_from, lead(created_at) OVER (ORDER BY created_at) AS silent_until,
       epoch(silent_until - silent_from) AS silent_seconds
FROM heard
QUALIFY silent_seconds > 600
