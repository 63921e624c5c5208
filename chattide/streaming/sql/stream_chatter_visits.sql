WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY channel_id, user_id ORDER BY event_time) + to_minutes(5) AS after_pause
    FROM shared_events WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY channel_id, user_id ORDER BY event_time) AS visit
    FROM marked
)
SELECT channel_id, user_id, min(event_time) AS visit_start, max(event_time) AS visit_end,
    count(*) AS message_count
FROM numbered GROUP BY channel_id, user_id, visit
