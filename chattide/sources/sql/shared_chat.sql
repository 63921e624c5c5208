-- The frames that are chat messages with an id, a channel and a readable time.
WITH fields AS (
    SELECT frame_id, received_at,
        object ->> '$.payload.event.message_id' AS event_id,
        object ->> '$.payload.event.broadcaster_user_id' AS channel_id,
        object ->> '$.payload.event.broadcaster_user_name' AS channel_name,
        object ->> '$.payload.event.chatter_user_id' AS user_id,
        object ->> '$.payload.event.chatter_user_name' AS username,
        object ->> '$.payload.event.message.text' AS text,
        object ->> '$.metadata.message_timestamp' AS "timestamp",
        json_extract(object, '$.payload.event.message.fragments[*]') AS fragments
    FROM shared_frames
    WHERE message_type = 'notification' AND subscription_type = 'channel.chat.message'
)
SELECT *,
    CASE WHEN regexp_full_match("timestamp",
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?')
    THEN try_cast(
        regexp_replace("timestamp", '(\.\d{6})\d+', '\1')
            || if(regexp_matches("timestamp", 'T.*[Z+-]'), '', ' Asia/Singapore')
        AS TIMESTAMPTZ)
    END AS event_time
FROM fields
WHERE event_id IS NOT NULL AND channel_id IS NOT NULL AND event_time IS NOT NULL
