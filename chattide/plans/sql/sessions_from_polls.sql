SELECT stream_id, channel_id, channel_name, started_at,
    (SELECT min(polled_at) FROM shared_timeline t
        WHERE t.previous_id = o.stream_id AND t.stream_id IS DISTINCT FROM o.stream_id) AS ended_at
FROM shared_observations o WHERE stream_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY polled_at, poll_id, channel_id) = 1
