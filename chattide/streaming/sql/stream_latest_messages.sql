WITH messages AS (
    FROM shared_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
)
SELECT channel_id,
    row_number() OVER (PARTITION BY channel_id ORDER BY event_time DESC, event_id)::INT AS place,
    event_id, username, text AS text_message, event_time
FROM messages QUALIFY place <= 25
