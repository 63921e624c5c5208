WITH events AS (
    SELECT *, time_bucket(to_minutes(10), appended_at) AS arrived FROM shared_events
), steps AS (
    SELECT step_start, (SELECT max(event_time) FROM events WHERE arrived < step_start) AS reached
    FROM (SELECT DISTINCT time_bucket(to_minutes(10), appended_at) AS step_start FROM chat_topic)
), grains(table_name, seconds, patience) AS (
    VALUES ('messages_per_minute', 60, 120), ('messages_every_five_seconds', 5, 30)
), windowed AS (
    SELECT table_name, arrived, channel_id, time_bucket(to_seconds(seconds), event_time) AS time,
        coalesce(time + to_seconds(seconds) <= reached - to_seconds(patience), false) AS late
    FROM events JOIN steps ON arrived = step_start, grains
), versions AS (
    SELECT step_start, table_name, channel_id AS id, time, count(*) AS messages, 1 AS version
    FROM steps JOIN windowed ON arrived <= step_start AND NOT late GROUP BY ALL
    UNION ALL SELECT step_start, 'messages_per_minute', channel_id, start_window, message_count, 0
    FROM steps, messages_per_minute
    UNION ALL
    SELECT step_start, 'messages_every_five_seconds', channel_id, start_window, message_count, 0
    FROM steps, messages_every_five_seconds
), served AS (
    SELECT step_start, table_name, time, arg_max(messages, version) AS messages
    FROM versions GROUP BY step_start, table_name, id, time
    UNION ALL SELECT step_start, 'chat_messages', event_time, 1 FROM steps, chat_messages
    UNION ALL SELECT step_start, 'chat_messages', first(event_time ORDER BY arrival), 1
    FROM steps JOIN events ON arrived <= step_start ANTI JOIN (SELECT event_id FROM chat_messages)
        USING (event_id)
    GROUP BY step_start, event_id
), late AS (
    SELECT arrived AS step_start, table_name, count(*) AS dropped FROM windowed WHERE late GROUP BY ALL
)
SELECT step_start, table_name, count(time) AS table_rows,
    coalesce(sum(messages), 0)::BIGINT AS messages, max(time) AS newest_time,
    coalesce(max(dropped), 0) AS late_records
FROM steps CROSS JOIN (SELECT table_name FROM grains UNION ALL SELECT 'chat_messages')
    LEFT JOIN served USING (step_start, table_name) LEFT JOIN late USING (step_start, table_name)
GROUP BY step_start, table_name
