SELECT channel_id, user_id, event_id, username, text, event_time
FROM shared_events ANTI JOIN chat_messages USING (channel_id, user_id)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id, user_id ORDER BY arrival) = 1
