WITH {{polls}},
faults AS (
    SELECT poll_id, count(*) AS states,
           count(*) FILTER (coalesce(state ->> 0, '') = '') AS keyless,
           count(*) FILTER ((state ->> 1) IS NULL) AS no_callsign,
           count(*) FILTER ((state ->> 5) IS NULL OR (state ->> 6) IS NULL) AS no_position
    FROM all_states
    GROUP BY poll_id
)
SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS polls,
       count(*) FILTER (http_status = 429) AS rate_limited,
       count(*) FILTER (coalesce(http_status, 0) NOT IN (200, 429)) AS failed,
       count(*) FILTER (http_status = 200 AND doc IS NULL) AS unreadable,
       count(doc) FILTER (http_status = 200 AND faults.states IS NULL) AS no_states,
       count(faults.states) AS usable,
       coalesce(sum(faults.states), 0)::BIGINT AS states,
       coalesce(sum(keyless), 0)::BIGINT AS keyless,
       coalesce(sum(no_callsign), 0)::BIGINT AS no_callsign,
       coalesce(sum(no_position), 0)::BIGINT AS no_position
FROM polls LEFT JOIN faults USING (poll_id)
GROUP BY 1
