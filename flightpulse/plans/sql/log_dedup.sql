SELECT min(id) AS id, * EXCLUDE (id), count(*) AS copies FROM flight_logs GROUP BY ALL
