-- Every minute of every finished session, with its number of messages.
WITH minutes AS (
    SELECT stream_id, channel_id,
        unnest(generate_series(0, (epoch_us(ended_at) - epoch_us(started_at)) // 60000000))
            AS stream_minute
    FROM stream_sessions WHERE ended_at > started_at
)
SELECT stream_id, minutes.channel_id, stream_minute, count(event_id) AS message_count
FROM minutes LEFT JOIN shared_session_chat USING (stream_id, stream_minute)
GROUP BY ALL
