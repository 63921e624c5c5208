-- The log after ingesting the topic, without ingested_at, which is the time of writing.
SELECT * EXCLUDE (ingested_at) FROM chat_messages
UNION ALL
SELECT event_id, e.channel_id, e.channel_name, s.stream_id, user_id, username, text, event_time
FROM shared_events e LEFT JOIN stream_sessions s USING (stream_id)
WHERE event_id NOT IN (SELECT event_id FROM chat_messages)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
