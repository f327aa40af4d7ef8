CASE WHEN velocity < 50 THEN 0 WHEN velocity < 100 THEN 50 WHEN velocity < 200 THEN 100
     WHEN velocity < 300 THEN 200 WHEN velocity >= 300 THEN 300 END
