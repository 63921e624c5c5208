WITH changes AS (FROM shared_timeline WHERE stream_id IS DISTINCT FROM previous_id)
SELECT channel_id, poll_id, 'open' AS change, stream_id, polled_at
FROM changes WHERE stream_id IS NOT NULL
UNION ALL
SELECT channel_id, poll_id, 'close', previous_id, polled_at
FROM changes WHERE previous_id IS NOT NULL
