WITH marked AS (
    SELECT *, event_time > to_seconds(30) + lag(event_time) OVER (
        PARTITION BY channel_id, line ORDER BY event_time) AS after_pause
    FROM (SELECT *, trim(lower(text_message), ' ') AS line FROM chat_messages) WHERE line != ''
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (
        PARTITION BY channel_id, line ORDER BY event_time) AS run
    FROM marked
)
SELECT first(event_id ORDER BY event_time, event_id) AS first_event_id, channel_id, line,
    min(event_time) AS wave_start, max(event_time) AS wave_end, count(*) AS messages,
    count(DISTINCT user_id) AS chatters
FROM numbered GROUP BY channel_id, line, run HAVING chatters >= 3
