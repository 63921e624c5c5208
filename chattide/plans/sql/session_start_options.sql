SELECT started_at FROM stream_sessions WHERE channel_name = 'Zorvanteli'
