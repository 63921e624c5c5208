WITH fresh AS (
    SELECT * FROM shared_events WHERE event_id NOT IN (SELECT event_id FROM chat_messages)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival) = 1
), messages AS (
    SELECT stream_id, event_time, true AS is_new FROM fresh
    UNION ALL SELECT stream_id, event_time, false FROM chat_messages
)
SELECT stream_id,
    floor((epoch_us(event_time) - epoch_us(started_at)) / 60e6)::BIGINT AS stream_minute,
    count(*) FILTER (is_new) AS new_messages, count(*) AS message_count
FROM messages JOIN stream_sessions USING (stream_id)
GROUP BY ALL HAVING new_messages > 0
