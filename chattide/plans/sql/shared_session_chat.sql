-- Logged messages of known sessions, with the session's columns and the minute since its start.
SELECT s.*, m.event_id, m.user_id, m.event_time,
    floor((epoch_us(m.event_time) - epoch_us(s.started_at)) / 60e6)::BIGINT AS stream_minute
FROM chat_messages m JOIN stream_sessions s USING (stream_id)
