SELECT window_seconds, channel_id, start_window, count(*) AS group_count,
    sum(part)::BIGINT AS message_count, (sum(part) - max(part))::BIGINT AS least_lost,
    (sum(part) - min(part))::BIGINT AS most_lost
FROM (SELECT * RENAME (message_count AS part) FROM shared_group_counts)
GROUP BY ALL HAVING count(*) > 1
