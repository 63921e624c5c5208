WITH runs AS (
    SELECT *, lead(polled_at) OVER (PARTITION BY channel_id ORDER BY number) AS next_at,
        count(*) FILTER (stream_id IS DISTINCT FROM previous_id) OVER (
            PARTITION BY channel_id, stream_id ORDER BY number) AS run
    FROM shared_timeline
)
SELECT channel_id, stream_id, max(run) AS runs, max(next_at) FILTER (run = 1) AS first_closed_at,
    max(polled_at) AS last_live_at, count(*) FILTER (run > 1) AS later_polls
FROM runs WHERE stream_id IS NOT NULL GROUP BY ALL HAVING max(run) > 1
