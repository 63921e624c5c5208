SELECT channel_id, stream_minute, count(*) AS sessions, avg(message_count) AS mean_messages,
    median(message_count)::DOUBLE AS median_messages
FROM shared_session_minutes GROUP BY ALL
