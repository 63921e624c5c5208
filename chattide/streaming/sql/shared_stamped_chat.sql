-- Chat frames with the session that their channel's latest poll showed on arrival.
WITH polls AS (
    SELECT channel_id, polled_at, stream_id FROM shared_observations
    QUALIFY row_number() OVER (PARTITION BY channel_id, polled_at ORDER BY poll_id DESC) = 1
)
SELECT c.*, p.stream_id
FROM shared_chat c
ASOF LEFT JOIN polls p ON c.channel_id = p.channel_id AND c.received_at >= p.polled_at
