SELECT event_id, channel_id, event_time, s.stream_id,
    (epoch_us(event_time) - epoch_us(started_at)) // 60000000 AS stream_minute
FROM chat_messages m JOIN stream_sessions s USING (channel_id)
WHERE m.stream_id IS NULL AND started_at <= event_time
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY started_at DESC, s.stream_id DESC) = 1
    AND (ended_at IS NULL OR ended_at > event_time)
