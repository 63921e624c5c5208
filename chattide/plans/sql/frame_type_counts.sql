SELECT collector_id, if(object IS NULL, 'unreadable', message_type) AS message_type,
    subscription_type, count(DISTINCT frame_id) AS frames,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM shared_frames GROUP BY ALL
