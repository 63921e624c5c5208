WITH marked AS (
    SELECT *, channel_name IS DISTINCT FROM lag(channel_name) OVER (
        PARTITION BY channel_id ORDER BY event_time, event_id) AS renamed
    FROM chat_messages WHERE channel_name IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (renamed) OVER (
        PARTITION BY channel_id ORDER BY event_time, event_id)::INT AS "version"
    FROM marked
)
SELECT channel_id, "version", channel_name, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY channel_id ORDER BY "version") AS valid_to,
    count(*) AS messages
FROM numbered GROUP BY channel_id, "version", channel_name
