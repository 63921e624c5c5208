WITH marked AS (
    SELECT *, coalesce(started_at <= to_minutes(5) + lag(ended_at) OVER (
        PARTITION BY channel_id ORDER BY started_at, stream_id), false) AS continues,
        (SELECT count(*) FROM chat_messages m WHERE m.stream_id = s.stream_id) AS messages
    FROM stream_sessions s
), numbered AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (
        PARTITION BY channel_id ORDER BY started_at, stream_id) AS number
    FROM marked
)
SELECT stream_id, channel_id, first(stream_id) OVER links AS chain_id,
    (row_number() OVER links)::INT AS chain_position,
    first(started_at) OVER links AS chain_started_at,
    sum(messages) OVER (PARTITION BY channel_id, number)::BIGINT AS chain_messages
FROM numbered
WINDOW links AS (PARTITION BY channel_id, number ORDER BY started_at, stream_id)
