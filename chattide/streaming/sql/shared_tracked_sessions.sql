-- The stored sessions, brought up to date with the polls.
WITH opened AS (
    SELECT stream_id, channel_id, channel_name, started_at, NULL AS ended_at
    FROM shared_observations
    WHERE stream_id IS NOT NULL AND stream_id NOT IN (SELECT stream_id FROM stream_sessions)
    QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY polled_at, poll_id, channel_id) = 1
), closed AS (
    SELECT previous_id AS stream_id, min(polled_at) AS closed_at
    FROM shared_timeline t WHERE previous_id IS DISTINCT FROM t.stream_id GROUP BY previous_id
)
SELECT stream_id, channel_id, channel_name, started_at, coalesce(ended_at, closed_at) AS ended_at
FROM (FROM stream_sessions UNION ALL FROM opened) LEFT JOIN closed USING (stream_id)
