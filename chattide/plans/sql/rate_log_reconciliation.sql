WITH counts (channel_id, moment, logged, by_minute, by_five_seconds) AS (
    SELECT channel_id, event_time, 1, 0, 0 FROM chat_messages
    UNION ALL SELECT channel_id, start_window, 0, message_count, 0 FROM messages_per_minute
    UNION ALL SELECT channel_id, start_window, 0, 0, message_count FROM messages_every_five_seconds
)
SELECT channel_id, time_bucket(to_minutes(1), moment) AS start_window,
    sum(logged)::BIGINT AS log_count, sum(by_minute)::BIGINT AS minute_count,
    sum(by_five_seconds)::BIGINT AS five_second_count
FROM counts
WHERE start_window >= (SELECT time_bucket(to_minutes(1), min(start_window)) FROM messages_per_minute)
    AND start_window <= (SELECT max(start_window) FROM messages_per_minute)
GROUP BY ALL HAVING log_count != minute_count OR minute_count != five_second_count
