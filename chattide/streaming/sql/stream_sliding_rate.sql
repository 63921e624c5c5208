SELECT channel_id, time_bucket(to_minutes(1), event_time) - to_minutes(age) AS start_window,
    start_window + to_minutes(5) AS end_window, count(*) AS message_count,
    count(*) / 5 AS per_minute
FROM (SELECT *, unnest(range(5)) AS age FROM shared_events)
GROUP BY channel_id, start_window
