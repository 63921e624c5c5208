SELECT channel_name, started_at AS start_time, stream_minute, count(*) AS message_count
FROM shared_session_chat WHERE channel_name = 'Zorvanteli'
GROUP BY stream_id, channel_name, started_at, stream_minute
ORDER BY stream_minute
