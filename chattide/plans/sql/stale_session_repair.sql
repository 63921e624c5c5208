WITH stale AS (
    SELECT s.stream_id, channel_id, s.started_at, min(later.started_at) AS next_started_at
    FROM stream_sessions s JOIN stream_sessions later USING (channel_id)
    WHERE s.ended_at IS NULL AND later.started_at > s.started_at GROUP BY ALL
)
SELECT *, coalesce((
    SELECT max(event_time) FROM chat_messages m
    WHERE m.stream_id = stale.stream_id AND event_time BETWEEN started_at AND next_started_at
), started_at) AS ended_at
FROM stale
