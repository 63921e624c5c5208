-- Every pair of channels with a common chatter.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS chatters
    FROM (SELECT DISTINCT channel_id, user_id FROM chat_messages WHERE user_id IS NOT NULL)
)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared,
    a.chatters AS chatters_a, b.chatters AS chatters_b
FROM members a JOIN members b ON a.user_id = b.user_id AND a.channel_id < b.channel_id
GROUP BY ALL
