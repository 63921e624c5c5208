WITH mentioned AS (
    SELECT *, unnest(list_distinct(mentions)) AS mentioned_user_id FROM shared_first_chat
)
SELECT m.event_id, m.mentioned_user_id, m.channel_id, r.event_id AS reply_event_id,
    epoch_us(r.event_time) - epoch_us(m.event_time) AS wait_micros
FROM mentioned m LEFT JOIN shared_first_chat r
    ON r.channel_id = m.channel_id AND r.user_id = m.mentioned_user_id
    AND r.event_time > m.event_time AND r.event_time <= m.event_time + to_minutes(2)
WHERE m.mentioned_user_id IS DISTINCT FROM m.user_id
QUALIFY row_number() OVER (
    PARTITION BY m.event_id, m.mentioned_user_id ORDER BY r.event_time, r.event_id) = 1
