SELECT *, (sum(aircraft) OVER (PARTITION BY carrier_class))::BIGINT AS class_aircraft
FROM (
    SELECT airline, coalesce(carrier_class, airline) AS carrier_class,
           count(*) AS aircraft, avg(velocity) AS avg_velocity
    FROM active_flights LEFT JOIN carrier_classes USING (airline)
    WHERE updated_at IS NULL OR updated_at >= '2025-11-03 07:00:00'
    GROUP BY 1, 2
)
