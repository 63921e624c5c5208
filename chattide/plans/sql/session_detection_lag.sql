WITH noticed AS (
    FROM shared_timeline WHERE stream_id IS NOT NULL
    QUALIFY number = min(number) OVER (PARTITION BY channel_id, stream_id) AND number > 1
)
SELECT channel_id, stream_id, started_at, polled_at AS first_seen_at,
    epoch_us(polled_at) - epoch_us(started_at) AS lag_micros,
    (SELECT count(DISTINCT event_id) FROM shared_chat c
        WHERE c.channel_id = n.channel_id AND started_at <= received_at AND received_at < polled_at
    ) AS missed_messages
FROM noticed n
