SELECT channel_name, username, text_message, event_time, ingested_at
FROM chat_messages ORDER BY event_time DESC, event_id LIMIT 25
