SELECT channel_id, start_window, message_count,
    coalesce(sum(message_count) OVER (PARTITION BY channel_id ORDER BY epoch_us(start_window)
        RANGE BETWEEN 300000000 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS prior_total,
    prior_total / 60 AS baseline
FROM messages_every_five_seconds
QUALIFY message_count >= 4 AND 60 * message_count >= 5 * prior_total
