WITH counted AS (
    SELECT window_seconds, channel_id,
        time_bucket(to_seconds(window_seconds), event_time) AS start_window,
        start_window + to_seconds(window_seconds) AS end_window,
        first(channel_name ORDER BY ingested_at, event_id) AS channel_name,
        first(stream_id ORDER BY ingested_at, event_id) AS stream_id, count(*) AS message_count
    FROM (SELECT *, unnest([60, 5]) AS window_seconds FROM chat_messages)
    GROUP BY window_seconds, channel_id, start_window
)
SELECT * FROM counted ANTI JOIN (
    SELECT 60 AS window_seconds, * FROM messages_per_minute
    UNION ALL SELECT 5, * FROM messages_every_five_seconds
) USING (window_seconds, channel_id, start_window)
