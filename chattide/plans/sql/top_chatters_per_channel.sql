SELECT channel_id,
    row_number() OVER (PARTITION BY channel_id ORDER BY count(*) DESC, user_id)::INT AS place,
    user_id,
    last(username ORDER BY event_time, event_id) FILTER (username IS NOT NULL) AS username,
    count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY channel_id) AS share
FROM chat_messages WHERE user_id IS NOT NULL
GROUP BY channel_id, user_id QUALIFY place <= 10
