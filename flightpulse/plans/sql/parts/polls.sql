polls AS (
    SELECT DISTINCT poll_id, fetched_at, http_status,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
    FROM feed_snapshots
),
all_states AS (
    SELECT poll_id, TRY_CAST(doc ->> 'time' AS BIGINT) AS epoch_seconds,
           generate_subscripts(doc -> '$.states[*]', 1) - 1 AS state_index,
           unnest(doc -> '$.states[*]') AS state
    FROM polls
    WHERE http_status = 200
)
