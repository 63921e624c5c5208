WITH RECURSIVE minutes AS (
    SELECT channel_id, time_bucket(to_minutes(1), event_time) AS minute_start, count(*) AS n
    FROM shared_events GROUP BY ALL
), reached AS (
    SELECT *, minute_start AS raised_at FROM minutes WHERE n >= 10
    UNION
    SELECT m.*, r.raised_at FROM reached r JOIN minutes m
        ON m.channel_id = r.channel_id AND m.minute_start = r.minute_start + to_minutes(1)
    WHERE m.n >= 5
)
SELECT channel_id, alert_start, max(minute_start) + to_minutes(1) AS alert_end,
    max(n) AS peak_count, sum(n)::BIGINT AS message_count
FROM (SELECT channel_id, minute_start, n, min(raised_at) AS alert_start FROM reached GROUP BY ALL)
GROUP BY channel_id, alert_start
