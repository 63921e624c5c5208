SELECT event_id, m.channel_id, stream_id, username, text_message, event_time,
    floor((epoch_us(event_time) - epoch_us(started_at)) / 1e6)::BIGINT AS stream_second
FROM chat_messages m LEFT JOIN stream_sessions USING (stream_id)
WHERE contains(
    translate(text_message, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    'clips.example')
