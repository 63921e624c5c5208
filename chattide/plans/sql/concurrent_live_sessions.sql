WITH minutes AS (
    SELECT unnest(generate_series(time_bucket(to_minutes(1), min(started_at)),
        max(greatest(started_at, ended_at)), to_minutes(1))) AS minute_start
    FROM stream_sessions
)
SELECT minute_start, count(stream_id) AS live_sessions, count(DISTINCT channel_id) AS live_channels
FROM minutes LEFT JOIN stream_sessions
    ON started_at <= minute_start AND minute_start < coalesce(ended_at, 'infinity')
GROUP BY minute_start
