SELECT stream_id, s.channel_id,
    count(*) FILTER (event_time < started_at) AS before_start,
    count(*) FILTER (event_time >= ended_at) AS after_end,
    count(*) FILTER (m.channel_id != s.channel_id) AS other_channel,
    max((epoch_us(event_time) - epoch_us(ended_at)) // 1000000) FILTER (event_time >= ended_at)
        AS overrun_seconds
FROM chat_messages m JOIN stream_sessions s USING (stream_id)
GROUP BY stream_id, s.channel_id HAVING before_start + after_end + other_channel > 0
