SELECT timezone('UTC', event_time)::DATE AS event_date,
    if(event_date < DATE '2025-03-08', 'archive', 'live') AS tier,
    count(*) AS messages, count(DISTINCT channel_id) AS channels,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM chat_messages GROUP BY event_date
