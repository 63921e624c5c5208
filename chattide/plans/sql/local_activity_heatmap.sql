SELECT channel_id, isodow(clock)::INT AS local_weekday, hour(clock)::INT AS local_hour,
    count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY channel_id) AS share
FROM (SELECT *, timezone('Asia/Singapore', event_time) AS clock FROM chat_messages)
GROUP BY channel_id, local_weekday, local_hour
