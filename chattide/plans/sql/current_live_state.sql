SELECT channel_id, stream_id, channel_name, started_at, polled_at
FROM shared_observations
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY polled_at DESC, poll_id DESC) = 1
    AND stream_id IS NOT NULL
