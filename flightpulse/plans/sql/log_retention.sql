SELECT * FROM flight_logs WHERE created_at IS NULL OR created_at >= '2025-10-31 09:00:00'
