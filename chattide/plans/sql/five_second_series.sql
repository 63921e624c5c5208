SELECT message_count AS "value", start_window AS "time", channel_name AS metric
FROM messages_every_five_seconds ORDER BY "time"
