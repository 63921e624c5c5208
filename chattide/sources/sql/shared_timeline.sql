-- Observations with their number in the channel's order and the session shown just before.
SELECT *, row_number() OVER channel AS number, lag(stream_id) OVER channel AS previous_id
FROM shared_observations
WINDOW channel AS (PARTITION BY channel_id ORDER BY polled_at, poll_id)
