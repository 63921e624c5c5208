SELECT stream_id, stream_minute, message_count,
    avg(message_count) OVER (timeline ROWS 4 PRECEDING) AS moving_mean,
    (sum(message_count) OVER timeline)::BIGINT AS running_total
FROM shared_session_minutes
WINDOW timeline AS (PARTITION BY stream_id ORDER BY stream_minute)
