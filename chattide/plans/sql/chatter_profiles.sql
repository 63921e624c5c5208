SELECT user_id,
    last(username ORDER BY event_time, event_id) FILTER (username IS NOT NULL) AS username,
    count(*) AS messages, count(DISTINCT channel_id) AS channels,
    count(DISTINCT stream_id) AS sessions,
    count(DISTINCT timezone('UTC', event_time)::DATE) AS active_days,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    first(channel_id ORDER BY n DESC, channel_id) AS home_channel_id
FROM (SELECT *, count(*) OVER (PARTITION BY user_id, channel_id) AS n FROM chat_messages)
WHERE user_id IS NOT NULL GROUP BY user_id
