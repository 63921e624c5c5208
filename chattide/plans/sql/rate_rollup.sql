SELECT grain, channel_id, time_bucket(to_hours(length), start_window) AS period_start,
    sum(message_count)::BIGINT AS message_count, count(*) AS active_minutes,
    max(message_count) AS peak_count,
    first(start_window ORDER BY message_count DESC, start_window) AS peak_minute
FROM (
    SELECT *, unnest(['hour', 'day']) AS grain, unnest([1, 24]) AS length FROM messages_per_minute
)
GROUP BY ALL
