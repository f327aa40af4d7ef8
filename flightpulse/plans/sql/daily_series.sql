SELECT summary_date, total_flights, avg_altitude FROM daily_stats
