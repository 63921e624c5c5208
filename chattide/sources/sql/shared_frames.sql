-- Every frame, with its text as `object` if that is one well-formed JSON object.
SELECT frame_id, collector_id, received_at, frame,
    CASE WHEN json_valid(frame) THEN if(json_type(frame) = 'OBJECT', frame, NULL) END AS object,
    object ->> '$.metadata.message_type' AS message_type,
    object ->> '$.metadata.subscription_type' AS subscription_type
FROM chat_frames
