WITH events AS (
    SELECT *, time_bucket(to_minutes(10), appended_at) AS step_start,
        time_bucket(to_minutes(1), event_time) AS start_window
    FROM shared_events
), steps AS (
    SELECT step_start, max(max(event_time)) OVER (
        ORDER BY step_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM events GROUP BY step_start
)
SELECT step_start, start_window, channel_id, channel_name, stream_id,
    sum(count(*)) OVER (
        PARTITION BY start_window, channel_id, channel_name, stream_id ORDER BY step_start
    )::BIGINT AS message_count
FROM events JOIN steps USING (step_start)
WHERE newest IS NULL OR start_window + to_minutes(1) > newest - to_minutes(2)
GROUP BY step_start, start_window, channel_id, channel_name, stream_id
