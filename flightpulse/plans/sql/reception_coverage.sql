WITH {{points}}
SELECT floor(b.lat * 2)::BIGINT AS cell_row, floor(b.lon * 2)::BIGINT AS cell_col,
       CASE WHEN abs(b.altitude) <= 15000 THEN floor(b.altitude / 3000)::BIGINT * 3000 END
           AS altitude_from,
       sum(ceil(epoch(b.created_at - a.created_at) / 15))::BIGINT AS polls,
       count(*) AS heard, heard / polls AS share_heard
FROM points AS b
JOIN points AS a ON a.track_no = b.track_no AND a.started_at = b.started_at AND a.step = b.step - 1
GROUP BY 1, 2, 3
