WITH numbered AS (
    SELECT *, message_type = 'session_welcome' AS welcome, count(*) FILTER (welcome) OVER (
        PARTITION BY collector_id ORDER BY received_at, frame_id) AS number
    FROM (SELECT DISTINCT * FROM shared_frames)
)
SELECT collector_id, min(frame_id) FILTER (welcome) AS welcome_frame_id,
    min(object ->> '$.payload.session.id') FILTER (welcome) AS connection_id,
    min(received_at) AS connected_at, max(received_at) AS last_frame_at, count(*) AS frames,
    count(*) FILTER (message_type = 'session_reconnect') > 0 AS reconnect_requested,
    epoch_us(lead(min(received_at)) OVER (PARTITION BY collector_id ORDER BY number))
        - epoch_us(max(received_at)) AS silence_micros
FROM numbered WHERE number > 0 GROUP BY collector_id, number
