WITH {{days}},
finished AS (SELECT * FROM days WHERE summary_date < '2025-11-03')
SELECT *, TIMESTAMP '2025-11-03 09:00:00' AS created_at, 'inserted' AS outcome
FROM finished ANTI JOIN daily_stats USING (summary_date)
UNION ALL
SELECT finished.*, created_at, 'updated' FROM finished JOIN daily_stats USING (summary_date)
UNION ALL
SELECT *, 'kept' FROM daily_stats ANTI JOIN finished USING (summary_date)
