WITH events AS (
    SELECT channel_id, event_time, max(event_time) OVER (
        ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM shared_events
), settings AS (
    SELECT window_seconds, unnest([0, 10, 30, 60, 120, 300, 900]) AS delay_seconds
    FROM (SELECT unnest([5, 60]) AS window_seconds)
)
SELECT window_seconds, delay_seconds, (SELECT count(*) FROM events) AS records,
    count(channel_id) AS late_records, count(DISTINCT channel_id) AS late_channels
FROM settings LEFT JOIN events
    ON time_bucket(to_seconds(window_seconds), event_time) + to_seconds(window_seconds)
        <= newest - to_seconds(delay_seconds)
GROUP BY window_seconds, delay_seconds
