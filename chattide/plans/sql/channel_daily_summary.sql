SELECT channel_id, event_date, count(*) AS messages,
    count(*) - count(stream_id) AS offline_messages,
    count(DISTINCT user_id) AS chatters, count(DISTINCT stream_id) AS sessions
FROM (SELECT *, timezone('UTC', event_time)::DATE AS event_date FROM chat_messages)
GROUP BY CUBE (channel_id, event_date)
