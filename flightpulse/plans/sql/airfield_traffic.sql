WITH RECURSIVE {{movements}},
placed AS (SELECT *, [floor(lat * 16), floor(lon * 16)]::BIGINT[] AS cell FROM movements),
cells AS (SELECT DISTINCT cell FROM placed),
reached AS (
    SELECT cell, cell AS other FROM cells
    UNION
    SELECT reached.cell, cells.cell
    FROM reached
    JOIN cells ON abs(cells.cell[1] - other[1]) <= 1 AND abs(cells.cell[2] - other[2]) <= 1
),
named AS (
    SELECT *, CASE WHEN count(*) OVER (PARTITION BY area) >= 3 THEN area END AS corner
    FROM placed JOIN (SELECT cell, min(other) AS area FROM reached GROUP BY cell) USING (cell)
),
hourly AS (
    SELECT corner, date_trunc('hour', moved_at) AS hour, count(*) AS movements,
           count(*) FILTER (movement = 'take_off') AS take_offs
    FROM named
    GROUP BY 1, 2
)
SELECT corner[1] AS airfield_row, corner[2] AS airfield_col, hour::DATE AS report_date,
       sum(take_offs)::BIGINT AS take_offs, sum(movements - take_offs)::BIGINT AS landings,
       first(hour ORDER BY movements DESC, hour) AS busiest_hour
FROM hourly
GROUP BY 1, 2, 3
