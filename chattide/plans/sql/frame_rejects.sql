SELECT DISTINCT frame_id, collector_id, received_at, frame,
    CASE
        WHEN object IS NULL THEN 'not_json'
        WHEN (object ->> '$.payload.event.message_id') IS NULL THEN 'no_event_id'
        WHEN (object ->> '$.payload.event.broadcaster_user_id') IS NULL THEN 'no_channel_id'
        ELSE 'bad_timestamp'
    END AS reason
FROM shared_frames
WHERE (object IS NULL
        OR message_type = 'notification' AND subscription_type = 'channel.chat.message')
    AND frame_id NOT IN (SELECT frame_id FROM shared_chat)
