-- Usable records per window of either size, channel, name and session.
SELECT window_seconds, time_bucket(to_seconds(window_seconds), event_time) AS start_window,
    start_window + to_seconds(window_seconds) AS end_window,
    channel_id, channel_name, stream_id, count(*) AS message_count
FROM (SELECT *, unnest([60, 5]) AS window_seconds FROM shared_events)
GROUP BY window_seconds, start_window, channel_id, channel_name, stream_id
