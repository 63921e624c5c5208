WITH sessions AS (
    SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY started_at, stream_id) AS number
    FROM stream_sessions
), attendance AS (
    SELECT stream_id, user_id,
        number - lag(number) OVER (PARTITION BY channel_id, user_id ORDER BY number) AS since
    FROM (SELECT DISTINCT stream_id, user_id FROM chat_messages WHERE user_id IS NOT NULL)
    JOIN sessions USING (stream_id)
)
SELECT stream_id, channel_id, count(user_id) AS chatters,
    count(user_id) FILTER (since IS NULL) AS newcomers, count(*) FILTER (since = 1) AS kept,
    count(*) FILTER (since > 1) AS returned,
    lag(count(user_id), 1, 0) OVER (PARTITION BY channel_id ORDER BY number) - kept AS lost
FROM sessions LEFT JOIN attendance USING (stream_id) GROUP BY stream_id, channel_id, number
