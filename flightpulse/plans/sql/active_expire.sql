SELECT * FROM active_flights WHERE updated_at IS NULL OR updated_at >= '2025-11-03 07:00:00'
