SELECT stream_id, channel_id, count(*) AS records, count(DISTINCT event_id) AS messages,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM shared_events ANTI JOIN stream_sessions USING (stream_id)
WHERE stream_id IS NOT NULL GROUP BY ALL
