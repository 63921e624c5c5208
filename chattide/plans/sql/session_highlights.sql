SELECT a.stream_id, a.event_time AS highlight_start,
    floor((epoch_us(a.event_time) - epoch_us(a.started_at)) / 1e6)::BIGINT AS stream_second,
    count(*) AS messages, count(DISTINCT b.user_id) AS chatters
FROM shared_session_chat a JOIN shared_session_chat b ON a.stream_id = b.stream_id
    AND epoch_us(b.event_time) - epoch_us(a.event_time) BETWEEN 0 AND 29999999
GROUP BY a.stream_id, a.event_id, a.event_time, a.started_at
QUALIFY row_number() OVER (PARTITION BY a.stream_id ORDER BY count(*) DESC, a.event_time) = 1
