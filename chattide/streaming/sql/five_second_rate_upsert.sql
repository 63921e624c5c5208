WITH counted AS (
    SELECT channel_id, time_bucket(to_seconds(5), event_time) AS start_window,
        first(channel_name ORDER BY arrival) AS first_name,
        first(stream_id ORDER BY arrival) AS first_session, count(*) AS recount
    FROM shared_events GROUP BY ALL
), merged AS (
    SELECT *, message_count IS NULL AS is_new
    FROM messages_every_five_seconds FULL JOIN counted USING (channel_id, start_window)
)
SELECT m.channel_id, if(is_new, first_name, m.channel_name) AS channel_name,
    if(is_new, known.stream_id, m.stream_id) AS stream_id, start_window,
    if(recount IS NULL, end_window, start_window + to_seconds(5)) AS end_window,
    coalesce(recount, message_count) AS message_count
FROM merged m LEFT JOIN stream_sessions known ON known.stream_id = first_session
