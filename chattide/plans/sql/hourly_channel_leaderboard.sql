WITH ranked AS (
    SELECT time_bucket(to_hours(1), event_time) AS hour_start,
        row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, channel_id)::INT AS place,
        channel_id, count(*) AS messages,
        count(*) / sum(count(*)) OVER (PARTITION BY hour_start) AS share
    FROM chat_messages GROUP BY hour_start, channel_id
)
SELECT a.*, b.place AS previous_place
FROM ranked a LEFT JOIN ranked b
    ON a.channel_id = b.channel_id AND a.hour_start = b.hour_start + to_hours(1)
WHERE a.place <= 10
