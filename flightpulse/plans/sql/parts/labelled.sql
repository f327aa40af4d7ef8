{{reports}},
labelled AS (
    SELECT coded.*, coalesce(airline_codes.airline, code, 'Unknown') AS airline
    FROM (SELECT *, {{code}} AS code FROM reports WHERE at_home) AS coded
    LEFT JOIN airline_codes USING (code)
)
