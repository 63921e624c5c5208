WITH minutes AS (
    SELECT *, count(*) OVER (PARTITION BY stream_id, stream_minute) AS n FROM shared_session_chat
)
SELECT stream_id, s.channel_id,
    floor((epoch_us(s.ended_at) - epoch_us(s.started_at)) / 1e6)::BIGINT AS duration_seconds,
    count(event_id) AS messages, count(DISTINCT user_id) AS chatters,
    first(stream_minute ORDER BY n DESC, stream_minute) AS peak_minute,
    coalesce(max(n), 0) AS peak_count
FROM stream_sessions s LEFT JOIN minutes USING (stream_id) GROUP BY ALL
