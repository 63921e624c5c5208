SELECT event_id, channel_id, channel_name, stream_id, user_id, username, text_message AS text,
    strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%fZ') AS "timestamp"
FROM chat_messages
