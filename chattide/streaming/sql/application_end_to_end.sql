WITH topic AS (
    SELECT 0 AS segment, arrival, event_id, channel_id, stream_id, event_time FROM shared_events
    UNION ALL
    SELECT 1, (received_at, 0, frame_id), event_id, channel_id, stream_id, event_time
    FROM shared_stamped_chat WHERE channel_id IN (SELECT channel_id FROM shared_directory)
), log AS (
    SELECT channel_id, stream_id FROM chat_messages
    UNION ALL
    SELECT t.channel_id, s.stream_id
    FROM topic t LEFT JOIN shared_tracked_sessions s USING (stream_id)
    WHERE event_id NOT IN (SELECT event_id FROM chat_messages)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY segment, arrival) = 1
), counted AS (
    SELECT size, channel_id, time_bucket(to_seconds(size), event_time) AS start_window,
        count(*) AS recount
    FROM (SELECT *, unnest([60, 5]) AS size FROM topic) GROUP BY ALL
), rates AS (
    SELECT size, channel_id, coalesce(recount, message_count) AS message_count
    FROM counted FULL JOIN (
        SELECT 60 AS size, * FROM messages_per_minute
        UNION ALL SELECT 5, * FROM messages_every_five_seconds
    ) USING (size, channel_id, start_window)
), everything AS (
    SELECT 'session' AS kind, channel_id, (ended_at IS NULL)::INT AS n FROM shared_tracked_sessions
    UNION ALL SELECT 'message', channel_id, (stream_id IS NOT NULL)::INT FROM log
    UNION ALL SELECT size::VARCHAR, channel_id, message_count FROM rates
)
SELECT channel_id,
    count(*) FILTER (kind = 'session') AS sessions,
    sum(if(kind = 'session', n, 0))::BIGINT AS open_sessions,
    count(*) FILTER (kind = 'message') AS messages,
    sum(if(kind = 'message', n, 0))::BIGINT AS session_messages,
    count(*) FILTER (kind = '60') AS minute_rows,
    sum(if(kind = '60', n, 0))::BIGINT AS minute_total,
    count(*) FILTER (kind = '5') AS five_second_rows,
    sum(if(kind = '5', n, 0))::BIGINT AS five_second_total
FROM everything GROUP BY channel_id
