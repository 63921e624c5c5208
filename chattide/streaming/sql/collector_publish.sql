SELECT event_id, channel_id, channel_name, stream_id, user_id, username, text, "timestamp"
FROM shared_stamped_chat
WHERE channel_id IN (SELECT channel_id FROM shared_directory)
