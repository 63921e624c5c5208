WITH events AS (
    SELECT *, appended_at >= TIMESTAMPTZ '2025-03-09 23:00:00+00' AS resumed,
        row_number() OVER (PARTITION BY event_id ORDER BY arrival) AS copy
    FROM shared_events
), judged AS (
    SELECT *, if(resumed, (SELECT max(event_time) FROM events WHERE NOT resumed), NULL) AS newest
    FROM events
)
SELECT channel_id, count(*) AS received, count(*) FILTER (copy = 1) AS logged,
    count(*) FILTER (newest IS NULL OR time_bucket(to_seconds(60), event_time) + to_seconds(60)
        > newest - to_seconds(120)) AS minute_total,
    count(*) FILTER (newest IS NULL OR time_bucket(to_seconds(5), event_time) + to_seconds(5)
        > newest - to_seconds(30)) AS five_second_total
FROM judged GROUP BY channel_id
