SELECT stream_id, stream_minute, channel_id, channel_name, started_at AS start_time,
    count(*) AS message_count, count(DISTINCT user_id) AS chatters
FROM shared_session_chat GROUP BY ALL
