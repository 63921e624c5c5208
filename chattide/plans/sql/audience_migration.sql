WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY stream_id) AS chatters
    FROM (SELECT DISTINCT stream_id, channel_id, ended_at, user_id FROM shared_session_chat)
    WHERE user_id IS NOT NULL
)
SELECT a.stream_id, m.channel_id AS to_channel_id, a.channel_id AS from_channel_id,
    count(DISTINCT user_id) AS movers, movers / chatters AS share
FROM audience a JOIN chat_messages m USING (user_id)
WHERE m.channel_id != a.channel_id
    AND epoch_us(event_time) - epoch_us(ended_at) BETWEEN 0 AND 299999999
GROUP BY a.stream_id, m.channel_id, a.channel_id, chatters HAVING movers >= 3
