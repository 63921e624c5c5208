SELECT message_count AS "value", start_window AS "time", channel_name AS metric
FROM messages_per_minute ORDER BY "time"
