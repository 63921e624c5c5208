SELECT channel_id, time_bucket(to_minutes(1), event_time) AS start_window,
    count(DISTINCT event_id) AS message_count
FROM shared_events GROUP BY ALL
